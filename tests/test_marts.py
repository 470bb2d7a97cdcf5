"""Replacement marts against DuckDB statements over the same candidate, metadata and
family-mapping inputs, plus a hand-worked three-row example."""

from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import catalog as ct
from tessera.plans import replacements as rp
from tessera.sources.readers import read_table, scan_tracks, table_path
from tests.compare import SQL_DIR, diff

MART_SQL = SQL_DIR / "marts"
NAMES = sorted(p.stem for p in MART_SQL.glob("*.sql"))


@pytest.fixture(scope="module")
def inputs(spark, sf_medium, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("marts"))
    tracks = scan_tracks(spark, table_path(sf_medium, "track_points"))
    ct.stem_candidates(tracks, read_table(spark, sf_medium, "family_matrix")).write.parquet(f"{folder}/stem_combinations")
    ct.track_metadata(tracks).write.parquet(f"{folder}/track_metadata")
    read_table(spark, sf_medium, "stem_family_map").write.parquet(f"{folder}/stem_family_map")
    return folder


def spark_marts(spark, folder):
    combos = spark.read.parquet(f"{folder}/stem_combinations")
    staged = rp.stage_combinations(combos)
    meta = rp.with_track_metadata(staged, spark.read.parquet(f"{folder}/track_metadata"))
    fam = rp.with_stem_families(meta, spark.read.parquet(f"{folder}/stem_family_map"))
    scored = rp.quality_scored(fam)
    top = rp.top_combinations(scored)
    return {
        "staged_combinations": staged, "combinations_with_metadata": meta, "combinations_with_families": fam,
        "quality_scored": scored, "top_combinations": top,
        "stem_compatibility_matrix": rp.stem_compatibility_matrix(staged),
        "track_replacement_options": rp.track_replacement_options(staged),
        "popular_replacements": rp.popular_replacements(staged),
        "family_compatibility": rp.family_compatibility(scored),
        "genre_mood_analysis": rp.genre_mood_analysis(scored),
        "key_tempo_compatibility": rp.key_tempo_compatibility(scored),
        "best_replacements": rp.best_replacements(top),
        "replacement_recommendations": rp.replacement_recommendations(top),
    }


@pytest.mark.parametrize("name", NAMES)
def test_mart_matches_duckdb(spark, inputs, name):
    con = duckdb.connect()
    for view in ("stem_combinations", "track_metadata", "stem_family_map"):
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{inputs}/{view}/*.parquet')")
    cur = con.execute((MART_SQL / f"{name}.sql").read_text())
    columns = [d[0] for d in cur.description]
    result = spark_marts(spark, inputs)[name]
    assert result.columns == columns
    assert result.count() > 0
    problem = diff(result.collect(), cur.fetchall())
    assert not problem, problem


def test_hand_worked_example(spark):
    # Three made-up combinations over three made-up tracks, worked out by hand.
    combos = spark.createDataFrame([
        ("s3://b/folder1/track1.wav", "piano", "rhodes", "s3://b/folder2/rhodes.wav", D("0.850000")),
        ("s3://b/folder1/track1.wav", "electric bass", "synth bass", "s3://b/folder3/sb.wav", D("0.920000")),
        ("s3://b/folder2/track2.wav", "full kit", "808 drums", "s3://b/folder4/808.wav", D("0.780000")),
    ], rp.COMBINATION_SCHEMA)
    meta = spark.createDataFrame([
        ("s3://b/folder1/track1.wav", "electronic", "energetic", "high", "C", 120, "t1.wav", "folder1", "x"),
        ("s3://b/folder2/track2.wav", "jazz", "mellow", "medium", "D", 95, "t2.wav", "folder2", "x"),
        ("s3://b/folder3/track3.wav", "rock", "aggressive", "high", "E", 140, "t3.wav", "folder3", "x"),
    ], "track_path string, genre string, mood string, energy string, key string, tempo int, "
       "audio_filename string, folder string, source string")
    mapping = spark.createDataFrame([("piano", "Keys"), ("rhodes", "Keys"), ("electric bass", "Bass"),
                                     ("synth bass", "Bass"), ("full kit", "Drums"), ("808 drums", "Drums")],
                                    "stem_type string, stem_family string")
    staged = rp.stage_combinations(combos)
    scored = rp.quality_scored(rp.with_stem_families(rp.with_track_metadata(staged, meta), mapping))
    rows = {r.replaced_stem_type: r for r in scored.collect()}
    assert rows["piano"].composite_quality_score == D("89.50") and rows["piano"].quality_tier == "good"
    assert rows["electric bass"].composite_quality_score == D("94.40")
    assert rows["full kit"].composite_quality_score == D("84.60") and rows["full kit"].quality_tier == "acceptable"
    assert rows["piano"].track_folder == "folder1" and rows["piano"].replacing_folder == "folder2"
    recs = rp.replacement_recommendations(rp.top_combinations(scored)).collect()
    assert [(r.replaced_stem_type, r.recommendation_priority) for r in recs] == [("electric bass", 4), ("piano", 3)]
    options = {r.track_path: r for r in rp.track_replacement_options(staged).collect()}
    t1 = options["s3://b/folder1/track1.wav"]
    assert t1.avg_similarity == D("0.885") and t1.pct_high_quality == D("50.00")
    genre = {r.genre: r for r in rp.genre_mood_analysis(scored).collect()}
    assert genre["electronic"].pct_high_quality == D("100.00") and genre["electronic"].avg_quality_score == D("91.95")
    assert rp.stem_compatibility_matrix(staged).count() == 3
    assert rp.family_compatibility(scored).count() == 3


def _combos(spark, rows):
    return spark.createDataFrame([(t, a, b, p, D(s)) for t, a, b, p, s in rows], rp.COMBINATION_SCHEMA)


def test_tiers_categories_and_tempo_bands_at_their_edges(spark):
    scores = ["0.950000", "0.949999", "0.900000", "0.899999", "0.850000", "0.849999", "0.750000", "0.749999"]
    combos = _combos(spark, [("s3://b/f/t.wav", "piano", f"x{i}", f"s3://b/g/{i}.wav", s) for i, s in enumerate(scores)])
    staged = rp.stage_combinations(combos)
    scored = rp.quality_scored(staged.withColumn("replaced_stem_family", F.lit(None).cast("string"))
                               .withColumn("replacing_stem_family", F.lit(None).cast("string")))
    got = {str(r.similarity_score): (r.similarity_category, r.quality_tier, r.same_family_replacement)
           for r in scored.collect()}
    assert got["0.950000"] == ("high", "excellent", False) and got["0.949999"] == ("high", "good", False)
    assert got["0.900000"][0] == "high" and got["0.899999"][0] == "medium"
    assert got["0.850000"][1] == "good" and got["0.849999"][1] == "acceptable"
    assert got["0.750000"] == ("medium", "acceptable", False) and got["0.749999"] == ("low", "poor", False)
    tempos = spark.createDataFrame([(t,) for t in [79, 80, 109, 110, 139, 140]], "tempo int")
    bands = [r.b for r in tempos.select(rp.tempo_band(F.col("tempo")).alias("b")).collect()]
    assert bands == ["Slow (< 80 BPM)", "Medium (80-110 BPM)", "Medium (80-110 BPM)", "Upbeat (110-140 BPM)",
                     "Upbeat (110-140 BPM)", "Fast (>= 140 BPM)"]


def test_same_family_poor_outranks_cross_family_excellent(spark):
    combos = _combos(spark, [
        ("s3://b/f/t.wav", "piano", "rhodes", "s3://b/g/r.wav", "0.700000"),
        ("s3://b/f/t.wav", "piano", "strings", "s3://b/g/s.wav", "0.990000"),
        ("s3://b/f/t.wav", "piano", "organ", "s3://b/g/o.wav", "0.600000"),
        ("s3://b/f/t.wav", "piano", "kick", "s3://b/g/k.wav", "0.500000"),
    ])
    # A made-up mapping with 'kick' mapped twice.
    mapping = spark.createDataFrame([("Piano ", "Keys"), ("rhodes", "Keys"), ("strings", "Pad"), ("organ", "Keys"),
                                     ("kick", "Drums"), ("KICK", "Percussion")], "stem_type string, stem_family string")
    meta = spark.createDataFrame([], "track_path string, genre string, mood string, energy string, key string, "
                                     "tempo int, audio_filename string, folder string, source string")
    fam = rp.with_stem_families(rp.with_track_metadata(rp.stage_combinations(combos), meta), mapping)
    assert fam.count() == 5 and fam.where(F.col("genre").isNotNull()).count() == 0
    top = rp.top_combinations(rp.quality_scored(fam)).orderBy("rank_within_stem").collect()
    # 0.70 same family scores 79.00, above 0.60 same family (72.00) and 0.99 cross family (69.30)
    assert [(r.replacing_stem_type, str(r.composite_quality_score), r.quality_tier) for r in top] == [
        ("rhodes", "79.00", "poor"), ("organ", "72.00", "poor"), ("strings", "69.30", "excellent")]
    assert rp.replacement_recommendations(rp.top_combinations(rp.quality_scored(fam))).count() == 0
