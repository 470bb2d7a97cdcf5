WITH staged AS (
  SELECT track_path, replaced_stem_type, replacing_stem_type, replacing_stem_path, similarity_score,
         CASE WHEN similarity_score >= 0.90 THEN 'high' WHEN similarity_score >= 0.75 THEN 'medium' ELSE 'low' END AS similarity_category,
         split_part(track_path, '/', 4) AS track_folder, split_part(replacing_stem_path, '/', 4) AS replacing_folder
  FROM stem_combinations
),
with_meta AS (
  SELECT s.*, m.genre, m.mood, m.energy, m.key, m.tempo, m.source
  FROM staged s LEFT JOIN (
    SELECT track_path, NULLIF(genre, '') AS genre, NULLIF(mood, '') AS mood, NULLIF(energy, '') AS energy,
           NULLIF(key, '') AS key, tempo, NULLIF(source, '') AS source FROM track_metadata
  ) m ON m.track_path = s.track_path
),
with_fam AS (
  SELECT w.*, a.stem_family AS replaced_stem_family, b.stem_family AS replacing_stem_family
  FROM with_meta w
  LEFT JOIN stem_family_map a ON lower(trim(w.replaced_stem_type)) = lower(trim(a.stem_type))
  LEFT JOIN stem_family_map b ON lower(trim(w.replacing_stem_type)) = lower(trim(b.stem_type))
),
scored AS (
  SELECT *,
         CASE WHEN similarity_score >= 0.95 THEN 'excellent' WHEN similarity_score >= 0.85 THEN 'good'
              WHEN similarity_score >= 0.75 THEN 'acceptable' ELSE 'poor' END AS quality_tier,
         COALESCE(replaced_stem_family IS NOT NULL AND replacing_stem_family IS NOT NULL
                  AND replaced_stem_family = replacing_stem_family, false) AS same_family_replacement,
         CAST(round(similarity_score * 70 + CASE WHEN COALESCE(replaced_stem_family = replacing_stem_family, false) THEN 30 ELSE 0 END, 2) AS DECIMAL(18,2)) AS composite_quality_score
  FROM with_fam
),
top AS (
  SELECT * FROM (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY track_path, replaced_stem_type ORDER BY
             composite_quality_score DESC, similarity_score DESC, replacing_stem_path ASC NULLS FIRST,
             replacing_stem_type ASC NULLS FIRST, replaced_stem_family ASC NULLS FIRST,
             replacing_stem_family ASC NULLS FIRST) AS INTEGER) AS rank_within_stem
    FROM scored
  ) WHERE rank_within_stem <= 3
)
SELECT track_path, genre, mood, energy, key, tempo, replaced_stem_type, replaced_stem_family, replacing_stem_type, replacing_stem_family, replacing_stem_path, rank_within_stem, similarity_score, composite_quality_score, quality_tier, same_family_replacement, similarity_category FROM top
