"""Replacement analytics: stage, enrich, score and rank stem-replacement candidates into
marts. Inputs are the candidate path rows, the per-path track metadata and the stem
family mapping seed.

Statistics are exact decimals: similarity averages are rounded half away from zero to
3 places, quality scores and percentages to 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tessera.functions.numeric import exact_ratio, pct, round_half_up
from tessera.operators.first_choice import first_choices
from tessera.operators.sizing import broadcast_if_small

COMBINATION_SCHEMA = StructType([
    StructField("track_path", StringType()),
    StructField("replaced_stem_type", StringType()),
    StructField("replacing_stem_type", StringType()),
    StructField("replacing_stem_path", StringType()),
    StructField("similarity_score", DecimalType(18, 6)),
])

DEFAULT_WEIGHT = 70
TOP_PER_STEM = 3
SCORE = DecimalType(18, 6)
QUALITY = DecimalType(18, 2)

# Advice text per (quality tier, same family).
RECOMMENDATIONS = {
    ("excellent", True): "Highly Recommended: Excellent match within same family",
    ("excellent", False): "Recommended: Excellent cross-family match",
    ("good", True): "Recommended: Good match within same family",
    ("good", False): "Consider: Good cross-family match",
}
# Tempo bands (lower bound included) and their labels.
TEMPO_BANDS = [(80, "Slow (< 80 BPM)"), (110, "Medium (80-110 BPM)"), (140, "Upbeat (110-140 BPM)")]
FAST_BAND = "Fast (>= 140 BPM)"

BEST_COLUMNS = [
    "track_path", "genre", "mood", "energy", "key", "tempo", "replaced_stem_type",
    "replaced_stem_family", "replacing_stem_type", "replacing_stem_family", "replacing_stem_path",
    "rank_within_stem", "similarity_score", "composite_quality_score", "quality_tier",
    "same_family_replacement", "similarity_category",
]


def _sim() -> Column:
    return F.col("similarity_score")


def _d(value: str) -> Column:
    return F.lit(value).cast(SCORE)


def _mean3(col: str) -> Column:
    return round_half_up(exact_ratio(F.sum(col), F.count(col)), 3)


def _mean2(col: str) -> Column:
    return round_half_up(exact_ratio(F.sum(col), F.count(col)), 2)


def _r3(c: Column) -> Column:
    return round_half_up(c, 3)


# -------------------------------------------------------------------- staging and scores

def stage_combinations(raw: DataFrame) -> DataFrame:
    """Adds the similarity category (>= 0.90 high, >= 0.75 medium, else low) and the
    folders of the track and of the replacing stem (fourth '/' field, '' if missing)."""
    category = (F.when(_sim() >= _d("0.90"), "high").when(_sim() >= _d("0.75"), "medium")
                .otherwise("low"))
    return raw.select(
        "track_path", "replaced_stem_type", "replacing_stem_type", "replacing_stem_path",
        "similarity_score", category.alias("similarity_category"),
        F.split_part(F.col("track_path"), F.lit("/"), F.lit(4)).alias("track_folder"),
        F.split_part(F.col("replacing_stem_path"), F.lit("/"), F.lit(4)).alias("replacing_folder"))


def with_track_metadata(staged: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attach genre, mood, energy, key, tempo and source of the track's metadata row
    (one per path); '' in the metadata reads as NULL, as after a CSV hand-off."""
    text = ["genre", "mood", "energy", "key", "source"]
    meta = metadata.select("track_path", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in text],
                           "tempo").dropDuplicates(["track_path"])
    return staged.join(meta, "track_path", "left").select(
        *staged.columns, "genre", "mood", "energy", "key", "tempo", "source")


def with_stem_families(df: DataFrame, mapping: DataFrame, first: str | None = None) -> DataFrame:
    """Family of the replaced and the replacing type from the mapping seed, matching
    lower(trim(type)) on both sides; a type mapped twice yields a row per mapping.
    ``first`` names a flag to add, which is true for exactly one of the rows that each row of ``df`` yields."""
    norm = mapping.select(F.lower(F.trim("stem_type")).alias("__t"), "stem_family")
    if first:
        norm = norm.withColumn("__n", F.row_number().over(Window.partitionBy("__t").orderBy("stem_family")))
    norm = broadcast_if_small(norm)
    number = {side: [F.col("__n").alias(side)] if first else [] for side in ("__rn", "__pn")}
    replaced = norm.select(F.col("__t").alias("__rt"), F.col("stem_family").alias("replaced_stem_family"), *number["__rn"])
    replacing = norm.select(F.col("__t").alias("__pt"), F.col("stem_family").alias("replacing_stem_family"), *number["__pn"])
    out = (df.join(replaced, F.lower(F.trim(df["replaced_stem_type"])) == replaced["__rt"], "left")
             .join(replacing, F.lower(F.trim(df["replacing_stem_type"])) == replacing["__pt"], "left"))
    if first:
        one = F.lit(1)
        out = out.withColumn(first, (F.coalesce("__rn", one) == 1) & (F.coalesce("__pn", one) == 1)).drop("__rn", "__pn")
    return out.drop("__rt", "__pt")


def unmapped_stem_types(combos: DataFrame, mapping: DataFrame) -> DataFrame:
    """Stem types (lower case, no outer spaces) that the family mapping lacks, with the
    number of combinations in which each is replaced and in which it replaces."""
    def role(column: str, replaced: int) -> Column:
        return F.struct(F.lower(F.trim(column)).alias("stem_type"), F.lit(replaced).alias("replaced"))

    roles = F.inline(F.array(role("replaced_stem_type", 1), role("replacing_stem_type", 0)))
    known = mapping.select(F.lower(F.trim("stem_type")).alias("stem_type"))
    return (combos.select(roles).where(F.col("stem_type").isNotNull()).groupBy("stem_type")
            .agg(F.count_if(F.col("replaced") == 1).alias("as_replaced"), F.count_if(F.col("replaced") == 0).alias("as_replacing"))
            .join(known, "stem_type", "left_anti"))


def quality_scored(df: DataFrame, weight: int = DEFAULT_WEIGHT) -> DataFrame:
    """Quality tier by similarity, same-family flag (false, never NULL, when a family is
    unknown) and composite = similarity x weight + (100 - weight if same family), exact
    then rounded to 2 places."""
    tier = (F.when(_sim() >= _d("0.95"), "excellent").when(_sim() >= _d("0.85"), "good")
            .when(_sim() >= _d("0.75"), "acceptable").otherwise("poor"))
    fam_a, fam_b = F.col("replaced_stem_family"), F.col("replacing_stem_family")
    same = F.coalesce(fam_a.isNotNull() & fam_b.isNotNull() & (fam_a == fam_b), F.lit(False))
    bonus = F.when(same, F.lit(100 - weight)).otherwise(F.lit(0))
    composite = round_half_up(_sim() * F.lit(weight) + bonus, 2)
    return df.withColumns({"quality_tier": tier, "same_family_replacement": same,
                           "composite_quality_score": composite})


def exclusive_replacements(scored: DataFrame) -> DataFrame:
    """Good and excellent swaps for the whole catalogue, best first, such that no stem type of a track is
    replaced twice and no donor stem is used twice."""
    text = ["track_path", "replaced_stem_type", "replacing_stem_path", "replacing_stem_type"]
    rows = (scored.where(F.col("quality_tier").isin("excellent", "good"))
            .select(*text, "similarity_score", "composite_quality_score"))
    order = [-F.col("composite_quality_score"), -F.col("similarity_score"), *map(F.col, text)]
    return first_choices(rows, order, ["track_path", "replaced_stem_type"], ["replacing_stem_path"])


def ranked_combinations(scored: DataFrame) -> DataFrame:
    """Rank of each option of a (track, replaced type): composite, then similarity,
    descending, then donor path, type and families ascending (NULL first). Each group is
    bounded by the stems of at most k similar tracks."""
    w = Window.partitionBy("track_path", "replaced_stem_type").orderBy(
        F.col("composite_quality_score").desc(), _sim().desc(),
        F.col("replacing_stem_path").asc_nulls_first(), F.col("replacing_stem_type").asc_nulls_first(),
        F.col("replaced_stem_family").asc_nulls_first(), F.col("replacing_stem_family").asc_nulls_first())
    return scored.withColumn("rank_within_stem", F.row_number().over(w))


def top_combinations(scored: DataFrame, n: int = TOP_PER_STEM) -> DataFrame:
    """The ``n`` best options per (track, replaced type), with their rank. Spark limits each
    window group to ``n`` rows before the shuffle."""
    return ranked_combinations(scored).where(F.col("rank_within_stem") <= n)


# ------------------------------------------------------------------------------- marts

def stem_compatibility_matrix(staged: DataFrame) -> DataFrame:
    """Similarity statistics per (replaced type, replacing type)."""
    agg = staged.groupBy("replaced_stem_type", "replacing_stem_type").agg(
        F.count(F.lit(1)).alias("combination_count"),
        _mean3("similarity_score").alias("avg_similarity"),
        _r3(F.min("similarity_score")).alias("min_similarity"),
        _r3(F.max("similarity_score")).alias("max_similarity"),
        F.count_if(_sim() >= _d("0.9")).alias("high_similarity_count"),
        F.count_if(_sim() >= _d("0.75")).alias("medium_similarity_count"))
    return (agg.withColumn("pct_high_similarity", pct(F.col("high_similarity_count"), F.col("combination_count")))
            .orderBy(F.col("combination_count").desc(), F.col("avg_similarity").desc()))


def track_replacement_options(staged: DataFrame) -> DataFrame:
    """Number and quality of options per track (medium excludes high here)."""
    cat = F.col("similarity_category")
    agg = staged.groupBy("track_path").agg(
        F.count(F.lit(1)).alias("total_replacement_options"),
        F.count_distinct("replaced_stem_type").alias("stems_with_replacements"),
        F.count_distinct("replacing_stem_type").alias("unique_replacing_stems"),
        _mean3("similarity_score").alias("avg_similarity"),
        _r3(F.max("similarity_score")).alias("best_similarity"),
        F.count_if(cat == "high").alias("high_quality_options"),
        F.count_if(cat == "medium").alias("medium_quality_options"))
    return (agg.withColumn("pct_high_quality", pct(F.col("high_quality_options"), F.col("total_replacement_options")))
            .orderBy(F.col("total_replacement_options").desc()))


DONOR = ["replacing_stem_type", "replacing_stem_path", "replacing_folder"]


def uses_of_popular_donors(staged: DataFrame, n: int = 100) -> DataFrame:
    """The combinations of the ``n`` donor stems used most often, all that ``popular_replacements`` needs.
    It reads ``staged`` twice, so that should be a stored table; in return only those donors' tracks are told apart."""
    used = (staged.groupBy(*DONOR).agg(F.count(F.lit(1)).alias("__uses"))
            .orderBy(F.col("__uses").desc(), F.col("replacing_stem_path").asc(), F.col("replacing_stem_type").asc()).limit(n)
            .select(*[F.col(c).alias(f"__{c}") for c in DONOR]))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in DONOR]
    return staged.join(F.broadcast(used), same, "left_semi")


def popular_replacements(staged: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` donor stems used most often; ties by path, then type."""
    agg = staged.groupBy(*DONOR).agg(
        F.count(F.lit(1)).alias("times_used_as_replacement"),
        F.count_distinct("track_path").alias("unique_tracks"),
        F.count_distinct("replaced_stem_type").alias("stem_types_replaced"),
        _mean3("similarity_score").alias("avg_similarity"),
        _r3(F.max("similarity_score")).alias("max_similarity"))
    return agg.orderBy(F.col("times_used_as_replacement").desc(), F.col("replacing_stem_path").asc(),
                       F.col("replacing_stem_type").asc()).limit(n)


def _tier_counts(*tiers: str) -> list[Column]:
    return [F.count_if(F.col("quality_tier") == t).alias(f"{t}_count") for t in tiers]


def family_compatibility(scored: DataFrame) -> DataFrame:
    """Tier distribution and scores per (replaced family, replacing family)."""
    agg = (scored.where(F.col("replaced_stem_family").isNotNull() & F.col("replacing_stem_family").isNotNull())
           .groupBy("replaced_stem_family", "replacing_stem_family").agg(
               F.count(F.lit(1)).alias("total_combinations"),
               *_tier_counts("excellent", "good", "acceptable", "poor"),
               _mean3("similarity_score").alias("avg_similarity"),
               _mean2("composite_quality_score").alias("avg_quality_score"),
               _r3(F.max("similarity_score")).alias("max_similarity"),
               _r3(F.min("similarity_score")).alias("min_similarity")))
    same = F.col("replaced_stem_family") == F.col("replacing_stem_family")
    return (agg.withColumn("pct_high_quality", pct(F.col("excellent_count") + F.col("good_count"),
                                                   F.col("total_combinations")))
            .withColumn("replacement_type", F.when(same, "Same Family").otherwise("Cross Family"))
            .select("replaced_stem_family", "replacing_stem_family", "total_combinations",
                    "excellent_count", "good_count", "acceptable_count", "poor_count", "avg_similarity",
                    "avg_quality_score", "max_similarity", "min_similarity", "pct_high_quality",
                    "replacement_type")
            .orderBy(F.col("avg_quality_score").desc(), F.col("total_combinations").desc()))


def genre_mood_analysis(scored: DataFrame) -> DataFrame:
    """Volume and quality per (genre, mood, energy); rows need a genre."""
    high = F.col("quality_tier").isin("excellent", "good")
    agg = (scored.where(F.col("genre").isNotNull()).groupBy("genre", "mood", "energy").agg(
        F.count(F.lit(1)).alias("total_combinations"),
        F.count_distinct("track_path").alias("unique_tracks"),
        F.count_distinct("replaced_stem_type").alias("stem_types_replaced"),
        F.count_distinct("replacing_stem_type").alias("unique_replacement_stems"),
        _mean3("similarity_score").alias("avg_similarity"),
        _mean2("composite_quality_score").alias("avg_quality_score"),
        F.count_if(high).alias("high_quality_count")))
    return (agg.withColumn("pct_high_quality", pct(F.col("high_quality_count"), F.col("total_combinations")))
            .orderBy(F.col("total_combinations").desc()))


def tempo_band(tempo: Column) -> Column:
    band = None
    for upper, label in TEMPO_BANDS:
        band = F.when(tempo < upper, label) if band is None else band.when(tempo < upper, label)
    return band.otherwise(FAST_BAND)


def key_tempo_compatibility(scored: DataFrame) -> DataFrame:
    """Volume and quality per (key, tempo band); rows need a key and a tempo."""
    agg = (scored.where(F.col("key").isNotNull() & F.col("tempo").isNotNull())
           .withColumn("tempo_range", tempo_band(F.col("tempo")))
           .groupBy("key", "tempo_range").agg(
               F.count(F.lit(1)).alias("total_combinations"),
               F.count_distinct("track_path").alias("unique_tracks"),
               _mean3("similarity_score").alias("avg_similarity"),
               _mean2("composite_quality_score").alias("avg_quality_score"),
               *_tier_counts("excellent", "good")))
    return (agg.withColumn("pct_high_quality", pct(F.col("excellent_count") + F.col("good_count"),
                                                   F.col("total_combinations")))
            .orderBy("key", "tempo_range"))


def best_replacements(top: DataFrame) -> DataFrame:
    """The top options per stem as a 17-column mart, by track, type and rank."""
    return top.select(*BEST_COLUMNS).orderBy("track_path", "replaced_stem_type", "rank_within_stem")


def replacement_recommendations(top: DataFrame) -> DataFrame:
    """Rank-1 option per stem when its tier is excellent or good, with advice text and a
    priority by similarity (>= 0.95 5, >= 0.90 4, >= 0.85 3, >= 0.80 2, else 1)."""
    same = F.col("same_family_replacement")
    text = None
    for (tier, is_same), advice in RECOMMENDATIONS.items():
        cond = (F.col("quality_tier") == tier) & (same if is_same else ~same)
        text = F.when(cond, advice) if text is None else text.when(cond, advice)
    text = text.otherwise("Review: Check compatibility")
    priority = (F.when(_sim() >= _d("0.95"), 5).when(_sim() >= _d("0.90"), 4)
                .when(_sim() >= _d("0.85"), 3).when(_sim() >= _d("0.80"), 2).otherwise(1))
    columns = [c for c in BEST_COLUMNS if c != "similarity_category"]
    return (top.where((F.col("rank_within_stem") == 1) & F.col("quality_tier").isin("excellent", "good"))
            .select(*columns, text.alias("recommendation"), priority.alias("recommendation_priority"))
            .orderBy(F.col("recommendation_priority").desc(), F.col("composite_quality_score").desc()))


# ------------------------------------------------------------------- documented queries

def priority_recommendations(recs: DataFrame, min_priority: int = 4, n: int = 50) -> DataFrame:
    return (recs.where(F.col("recommendation_priority") >= min_priority)
            .orderBy(F.col("recommendation_priority").desc(), F.col("composite_quality_score").desc(),
                     F.col("track_path").asc(), F.col("replaced_stem_type").asc())
            .limit(n)
            .select("track_path", "genre", "mood", "replaced_stem_type", "replacing_stem_type",
                    "recommendation", "recommendation_priority", "composite_quality_score"))


def replacements_for_track(best: DataFrame, track_path: str) -> DataFrame:
    return (best.where(F.col("track_path") == track_path)
            .orderBy("replaced_stem_type", "rank_within_stem"))


def strong_family_pairs(families: DataFrame, min_pct: float = 50) -> DataFrame:
    return (families.where(F.col("pct_high_quality") > F.lit(min_pct))
            .select("replaced_stem_family", "replacing_stem_family", "replacement_type",
                    "total_combinations", "avg_quality_score", "pct_high_quality")
            .orderBy(F.col("avg_quality_score").desc()))


def genre_patterns(genre_mood: DataFrame) -> DataFrame:
    return (genre_mood.select("genre", "mood", "total_combinations", "unique_tracks", "pct_high_quality")
            .orderBy(F.col("total_combinations").desc()))


def key_tempo_patterns(key_tempo: DataFrame) -> DataFrame:
    return (key_tempo.select("key", "tempo_range", "total_combinations", "pct_high_quality")
            .orderBy("key", "tempo_range"))


def most_compatible_stems(matrix: DataFrame, n: int = 10) -> DataFrame:
    return matrix.orderBy(F.col("avg_similarity").desc(), F.col("replaced_stem_type").asc(),
                          F.col("replacing_stem_type").asc()).limit(n)


def most_flexible_tracks(options: DataFrame, n: int = 10) -> DataFrame:
    return options.orderBy(F.col("total_replacement_options").desc(), F.col("track_path").asc()).limit(n)


def top_donor_stems(popular: DataFrame, n: int = 20) -> DataFrame:
    return popular.orderBy(F.col("times_used_as_replacement").desc(), F.col("replacing_stem_path").asc(),
                           F.col("replacing_stem_type").asc()).limit(n)
