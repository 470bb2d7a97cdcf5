"""Replacement candidates from the track catalogue.

For each track with a vector, a key, a tempo and a usable stem, find the most similar
tracks in the same key and tempo, pair each of its original stems with every compatible
stem of those tracks, reject swaps that would duplicate a family the track already has,
and emit path rows. Everything runs as one set-based plan over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions.labels import cut_type, label_family, normalize_label
from tessera.operators.similarity import approx_cosine_top_k, blocked_cosine_top_k
from tessera.operators.sizing import broadcast_if_small
from tessera.operators.vector_index import add_to_index, search_index
from tessera.sources.schemas import STEM_SLOTS

DEFAULT_THRESHOLD = 0.7
DEFAULT_K = 10
MIN_CANDIDATE_STEMS = 2
ORIGINAL_SLOTS = 5
# Scores this close to 1 mark the query itself or an exact copy of it.
IDENTITY_BAND = 1.001e-5
DEFAULT_PREFIX = "s3://stems"
DEFAULT_SOURCE = "catalog"
# Sort order of match grades (a different order from the order they are tested in).
GRADE_ORDER = ["exact", "variation", "same_family", "matrix_compatible"]


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _has_vector(audio: Column) -> Column:
    return audio.isNotNull() & (F.size(audio) > 0)


# --------------------------------------------------------------------- tracks, slots

def eligible_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks that can be searched: non-empty vector, key, non-zero tempo and a stem in
    slots 1-5 with both a type and a filename (an all-zero vector still qualifies)."""
    usable = [_non_empty(F.col(f"stem_{i}_type")) & _non_empty(F.col(f"stem_{i}_filename"))
              for i in range(1, ORIGINAL_SLOTS + 1)]
    any_usable = usable[0]
    for u in usable[1:]:
        any_usable = any_usable | u
    return tracks.where(_has_vector(F.col("audio")) & _non_empty(F.col("key"))
                        & F.col("tempo").isNotNull() & (F.col("tempo") != 0) & any_usable)


def stem_slots(tracks: DataFrame) -> DataFrame:
    """One row per (id, slot, role) of a usable slot: 'original' for slots 1-5 with the
    type cut before its first ' (', 'donor' for slots 1-7 with the type as written."""
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"stem_{i}_type").alias("raw_type"),
                               F.col(f"stem_{i}_filename").alias("stem_filename"))
                      for i in range(1, STEM_SLOTS + 1)])
    flat = (tracks.select("id", F.inline(slots))
            .where(_non_empty(F.col("raw_type")) & _non_empty(F.col("stem_filename"))))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.lit(limit).alias("max_slot"))
                      for role, limit in (("original", ORIGINAL_SLOTS), ("donor", STEM_SLOTS))])
    both = flat.select("*", F.inline(roles)).where(F.col("slot") <= F.col("max_slot"))
    stem_type = F.when(F.col("role") == "original", cut_type(F.col("raw_type"))).otherwise(F.col("raw_type"))
    return both.select("id", "slot", "role", stem_type.alias("stem_type"), "stem_filename")


# ------------------------------------------------------------------------------ labels

def catalogue_labels(tracks: DataFrame) -> DataFrame:
    """Each distinct non-NULL stem type of slots 1-7, as written and as cut before its
    first ' ('. Partial aggregation keeps this shuffle to distinct labels per task."""
    types = F.array(*[F.col(f"stem_{i}_type") for i in range(1, STEM_SLOTS + 1)])
    raw = tracks.select(F.explode(types).alias("raw_label")).where(F.col("raw_label").isNotNull())
    both = raw.select(F.explode(F.array_distinct(F.array("raw_label", cut_type(F.col("raw_label"))))).alias("raw_label"))
    return both.distinct()


def canonical_labels(labels: DataFrame) -> DataFrame:
    return labels.select("raw_label", normalize_label(F.col("raw_label")).alias("normalized"))


def label_families(labels: DataFrame) -> DataFrame:
    normalized = canonical_labels(labels)
    return normalized.withColumn("family", label_family(F.col("raw_label"), F.col("normalized")))


def compatibility_pairs(matrix: DataFrame) -> DataFrame:
    """Directed (from_family, to_family) pairs whose grid cell is exactly 'YES'; the row's
    family is replaced by the column's."""
    columns = [c for c in matrix.columns if c != "family"]
    cells = matrix.unpivot(["family"], columns, "to_family", "cell")
    return (cells.where(F.col("cell") == "YES")
            .select(F.col("family").alias("from_family"), "to_family"))


def match_grade(orig_raw: Column, donor_raw: Column, orig_norm: Column, donor_norm: Column,
                orig_family: Column, donor_family: Column, allowed: Column) -> Column:
    """Grade of a label pair: 'exact', 'variation', 'matrix_compatible', 'same_family' or
    'none', first match; ``allowed`` is true when the family pair is in the grid."""
    known = orig_family.isNotNull() & donor_family.isNotNull()
    return (F.when(~_non_empty(orig_raw) | ~_non_empty(donor_raw), "none")
            .when(orig_norm == donor_norm, "exact")
            .when(orig_norm.contains(donor_norm) | donor_norm.contains(orig_norm), "variation")
            .when(known & F.coalesce(allowed, F.lit(False)), "matrix_compatible")
            .when(known & (orig_family == donor_family), "same_family")
            .otherwise("none"))


def _with_allowed(df: DataFrame, pairs: DataFrame, orig_family: str, donor_family: str) -> DataFrame:
    flagged = pairs.select(F.col("from_family").alias(orig_family), F.col("to_family").alias(donor_family),
                           F.lit(True).alias("__allowed")).distinct()
    return df.join(broadcast_if_small(flagged), [orig_family, donor_family], "left")


def label_pair_grades(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Grade every ordered pair of catalogue labels. The output is, by definition, the
    square of the label dictionary (distinct labels, not rows), so it is formed as a
    product of that dictionary with itself."""
    fam = label_families(labels)
    o = fam.select(F.col("raw_label").alias("original_label"), F.col("normalized").alias("o_norm"),
                   F.col("family").alias("o_family"))
    d = fam.select(F.col("raw_label").alias("donor_label"), F.col("normalized").alias("d_norm"),
                   F.col("family").alias("d_family"))
    graded = _with_allowed(o.crossJoin(d), pairs, "o_family", "d_family")
    return graded.select("original_label", "donor_label", match_grade(
        F.col("original_label"), F.col("donor_label"), F.col("o_norm"), F.col("d_norm"),
        F.col("o_family"), F.col("d_family"), F.col("__allowed")).alias("match_type"))


def family_matrix_audit(matrix: DataFrame) -> DataFrame:
    """Faults of the compatibility grid: cells other than exactly 'YES' or 'NO', and row
    families that no column is named for."""
    columns = [c for c in matrix.columns if c != "family"]
    cells = matrix.unpivot(["family"], columns, "replacing_family", "cell_value")
    bad = cells.where(~F.coalesce(F.col("cell_value").isin("YES", "NO"), F.lit(False)))
    missing = matrix.where(~F.coalesce(F.col("family").isin(columns), F.lit(False)))
    return (bad.select("family", "replacing_family", F.lit("bad_cell").alias("issue"), "cell_value")
            .union(missing.select("family", "family", F.lit("missing_column"), F.lit(None).cast("string"))))


# ------------------------------------------------------------------------- similarity

def _search_sides(tracks: DataFrame, min_stems: int = MIN_CANDIDATE_STEMS) -> tuple[DataFrame, DataFrame]:
    dim = F.size("audio").alias("dim")
    queries = eligible_tracks(tracks).select("id", "key", "tempo", dim, F.col("audio").alias("vec"))
    candidates = (tracks.where((F.col("found_stems") >= min_stems) & _has_vector(F.col("audio"))
                               & F.col("key").isNotNull() & F.col("tempo").isNotNull())
                  .select("id", "key", "tempo", dim, F.col("audio").alias("vec")))
    return queries, candidates


def drop_near_identical(pairs: DataFrame) -> DataFrame:
    """Drop hits scoring within the identity band of 1: the query itself and its copies."""
    return pairs.where(F.abs(F.col("score") - 1.0) > IDENTITY_BAND)


def similar_tracks(tracks: DataFrame, threshold: float = DEFAULT_THRESHOLD, k: int = DEFAULT_K,
                   tile_size: int | None = None, min_stems: int = MIN_CANDIDATE_STEMS) -> DataFrame:
    """For each eligible track, its best ``k`` tracks by audio cosine with the same key,
    tempo and vector length, found_stems >= 2 and score >= ``threshold``; the track itself
    and its exact copies are dropped only after the cut to ``k``. Candidates need at
    least ``min_stems`` found stems."""
    queries, candidates = _search_sides(tracks, min_stems)
    extra = {"tile_size": tile_size} if tile_size else {}
    top = blocked_cosine_top_k(queries, candidates, ["key", "tempo", "dim"], threshold, k, **extra)
    return drop_near_identical(top)


def approx_similar_tracks(tracks: DataFrame, threshold: float = DEFAULT_THRESHOLD, k: int = DEFAULT_K,
                          bits: int = 6, tables: int = 16) -> DataFrame:
    """``similar_tracks`` with SimHash buckets in very large blocks: fewer pairs are scored there, at the
    price of recall; scores stay exact. ``bits`` and ``tables`` hold for all those blocks."""
    queries, candidates = _search_sides(tracks)
    top = approx_cosine_top_k(queries, candidates, ["key", "tempo", "dim"], threshold, k,
                              bits=bits, tables=tables)
    return drop_near_identical(top)


# ----------------------------------------------------------------- stored track index

def _known_key_and_tempo(tracks: DataFrame) -> DataFrame:
    """Key and tempo, NULL where they are missing (an empty key, a tempo of 0), with the vector."""
    return tracks.select("id", F.nullif("key", F.lit("")).alias("key"), F.nullif("tempo", F.lit(0)).alias("tempo"),
                         "found_stems", F.col("audio").alias("vec"))


def index_tracks(tracks: DataFrame, location: str) -> None:
    """Add the tracks with a vector, a key and a tempo to the search index at ``location``.

    The first call creates the index. Later ones add the tracks that it lacks, without a rebuild."""
    add_to_index(_known_key_and_tempo(tracks).where("key IS NOT NULL AND tempo IS NOT NULL"), location)


def indexed_similar_tracks(tracks: DataFrame, location: str, threshold: float = DEFAULT_THRESHOLD, k: int = DEFAULT_K,
                           probes: int = 8) -> DataFrame:
    """``similar_tracks`` of ``tracks`` among those in the index at ``location``. Few pairs are scored, so
    some neighbours can be missed: more ``probes`` miss fewer. Scores are exact."""
    queries = eligible_tracks(tracks).select("id", "key", "tempo", F.col("audio").alias("vec"))
    return drop_near_identical(search_index(queries, location, threshold, k, ["key", "tempo"], probes,
                                            where=F.col("found_stems") >= MIN_CANDIDATE_STEMS))


def key_tempo_suggestions(tracks: DataFrame, location: str, threshold: float = DEFAULT_THRESHOLD, probes: int = 16) -> DataFrame:
    """For each track without a key or tempo, those of its most similar track in the index at ``location``.

    What the track does have must be equal in the other track. A track without a vector, or without
    another one scoring ``threshold``, gets no row."""
    queries = _known_key_and_tempo(tracks)
    found = None
    for has in ([], ["key"], ["tempo"]):
        missing = [c for c in ("key", "tempo") if c not in has]
        own = queries.where(F.expr(" AND ".join([*(f"{c} IS NULL" for c in missing), *(f"{c} IS NOT NULL" for c in has)])))
        best = search_index(own, location, threshold, 1, has, probes)
        found = best if found is None else found.union(best)
    known = _known_key_and_tempo(tracks).select(F.col("id").alias("neighbour_id"), "key", "tempo")
    return found.join(known, "neighbour_id").select(F.col("query_id").alias("id"), "neighbour_id", "score", "key", "tempo")


def neighbour_descriptions(similar: DataFrame, tracks: DataFrame) -> DataFrame:
    """'{position} - {genre} - {mood} - {energy}' per similar track; position counts from
    0 within its query by score, and a NULL field reads 'Unknown'."""
    position = F.row_number().over(Window.partitionBy("query_id")
                                   .orderBy(F.col("score").desc(), F.col("neighbour_id").asc())) - 1
    info = tracks.select(F.col("id").alias("neighbour_id"), "genre", "mood", "energy")
    text = F.concat_ws(" - ", F.col("position").cast("string"),
                       *[F.coalesce(F.col(c), F.lit("Unknown")) for c in ("genre", "mood", "energy")])
    return (similar.withColumn("position", position.cast("int")).join(info, "neighbour_id", "left")
            .select("query_id", "neighbour_id", "position", text.alias("description")))


# ----------------------------------------------------------------------------- matching

def original_stems(tracks: DataFrame, labels: DataFrame) -> DataFrame:
    """The original stems (slots 1-5, cut types) of eligible tracks with their canonical
    label and family, the track's folder and file, and ``__families``: the families of
    all originals of the same track (with repeats and NULLs). A track has at most five
    originals, so the window that gathers them holds at most five rows; it also leaves
    the stems partitioned by track, which the join to the similar tracks reuses."""
    o_lab = labels.select(F.col("raw_label").alias("original_type"),
                          F.col("normalized").alias("original_normalized"),
                          F.col("family").alias("original_family"))
    slots = F.array(*[F.struct(F.lit(i).alias("original_slot"), F.col(f"stem_{i}_type").alias("raw_type"),
                               F.col(f"stem_{i}_filename").alias("stem_filename"))
                      for i in range(1, ORIGINAL_SLOTS + 1)])
    per_track = Window.partitionBy("query_id")
    return (eligible_tracks(tracks)
            .select(F.col("id").alias("query_id"), F.col("folder").alias("query_folder"),
                    F.col("audio_filename").alias("query_file"), F.inline(slots))
            .where(_non_empty(F.col("raw_type")) & _non_empty(F.col("stem_filename")))
            .select("query_id", "query_folder", "query_file", "original_slot",
                    cut_type(F.col("raw_type")).alias("original_type"))
            .join(o_lab, "original_type", "left")
            .withColumn("__families", F.transform(F.collect_list(F.struct("original_family")).over(per_track),
                                                  lambda x: x["original_family"])))


def donor_stems(tracks: DataFrame, labels: DataFrame) -> DataFrame:
    """Every usable stem of slots 1-7 as written, with the track's folder and source and
    the stem's canonical label and family, keyed by ``neighbour_id``."""
    d_lab = labels.select(F.col("raw_label").alias("donor_type"),
                          F.col("normalized").alias("matched_normalized"),
                          F.col("family").alias("donor_family"))
    slots = F.array(*[F.struct(F.lit(i).alias("donor_slot"), F.col(f"stem_{i}_type").alias("donor_type"),
                               F.col(f"stem_{i}_filename").alias("donor_filename"))
                      for i in range(1, STEM_SLOTS + 1)])
    return (tracks.select(F.col("id").alias("neighbour_id"), "folder", "source", F.inline(slots))
            .where(_non_empty(F.col("donor_type")) & _non_empty(F.col("donor_filename")))
            .join(d_lab, "donor_type", "left"))


def graded_pairs(tracks: DataFrame, matrix: DataFrame, similar: DataFrame, labels: DataFrame) -> DataFrame:
    """Every original stem of each eligible query paired with every stem of each of its
    similar tracks, with a grade that is not 'none'. Each query has at most 5 originals
    and k neighbours of at most 7 stems, so the output per query is bounded."""
    joined = (original_stems(tracks, labels).join(similar, "query_id")
              .join(donor_stems(tracks, labels), "neighbour_id"))
    joined = _with_allowed(joined, compatibility_pairs(matrix), "original_family", "donor_family")
    grade = match_grade(F.col("original_type"), F.col("donor_type"), F.col("original_normalized"),
                        F.col("matched_normalized"), F.col("original_family"), F.col("donor_family"),
                        F.col("__allowed"))
    return joined.withColumn("match_type", grade).where(F.col("match_type") != "none").drop("__allowed")


def stem_matches(tracks: DataFrame, matrix: DataFrame, similar: DataFrame,
                 labels: DataFrame | None = None) -> DataFrame:
    """Graded pairs ranked within (query, original slot) by grade in the order exact,
    variation, same_family, matrix_compatible, then score, neighbour and donor slot."""
    labels = labels if labels is not None else label_families(catalogue_labels(tracks))
    graded = graded_pairs(tracks, matrix, similar, labels)
    grade_rank = F.array_position(F.array(*[F.lit(g) for g in GRADE_ORDER]), F.col("match_type"))
    rank = F.row_number().over(Window.partitionBy("query_id", "original_slot").orderBy(
        grade_rank.asc(), F.col("score").desc(), F.col("neighbour_id").asc(), F.col("donor_slot").asc()))
    return graded.withColumn("match_rank", rank.cast("int"))


STEM_MATCH_COLUMNS = ["query_id", "original_slot", "neighbour_id", "donor_slot", "original_type",
                      "donor_type", "donor_filename", "folder", "source", "score", "match_type",
                      "original_normalized", "matched_normalized", "match_rank"]


def family_clash() -> Column:
    """Whether a swap's donor family is known, differs from the replaced stem's family and
    is already among the families of the query's original stems once every occurrence
    of the replaced family is removed (``__families`` comes with each original stem)."""
    orig, donor = F.col("original_family"), F.col("donor_family")
    # NULL families never clash; dropping them keeps array_contains from returning NULL.
    others = F.filter("__families", lambda f: f.isNotNull() & ~f.eqNullSafe(orig))
    clash = donor.isNotNull() & ~donor.eqNullSafe(orig) & F.array_contains(others, donor)
    return F.coalesce(clash, F.lit(False))


def drop_family_clashes(matches: DataFrame) -> DataFrame:
    return matches.where(~family_clash())


def _path(prefix: str, folder: Column, filename: Column) -> Column:
    return F.concat(F.lit(prefix.rstrip("/")), F.lit("/"), F.coalesce(folder, F.lit("")), F.lit("/"),
                    F.coalesce(filename, F.lit("")))


STEM_SWAP_IDS = ["query_id", "original_slot", "neighbour_id", "donor_slot"]


def stem_candidates(tracks: DataFrame, matrix: DataFrame, prefix: str = DEFAULT_PREFIX,
                    threshold: float = DEFAULT_THRESHOLD, k: int = DEFAULT_K) -> DataFrame:
    """Proposed stem swaps as path rows: ``stem_candidates_with_ids`` without the ids, not deduplicated."""
    return stem_candidates_with_ids(tracks, matrix, prefix, threshold, k).drop(*STEM_SWAP_IDS)


def stem_candidates_with_ids(tracks: DataFrame, matrix: DataFrame, prefix: str = DEFAULT_PREFIX,
                             threshold: float = DEFAULT_THRESHOLD, k: int = DEFAULT_K) -> DataFrame:
    """Proposed stem swaps: the ids of both tracks and the slots of both stems, track_path,
    replaced_stem_type (cut), replacing_stem_type (as written), replacing_stem_path and the
    track similarity rounded half up to 6 places."""
    similar = similar_tracks(tracks, threshold, k)
    labels = label_families(catalogue_labels(tracks))
    kept = drop_family_clashes(graded_pairs(tracks, matrix, similar, labels))
    score = F.round(F.col("score").cast(DecimalType(38, 20)), 6).cast(DecimalType(18, 6))
    return kept.select(
        *STEM_SWAP_IDS,
        _path(prefix, F.col("query_folder"), F.col("query_file")).alias("track_path"),
        F.col("original_type").alias("replaced_stem_type"),
        F.col("donor_type").alias("replacing_stem_type"),
        _path(prefix, F.col("folder"), F.col("donor_filename")).alias("replacing_stem_path"),
        score.alias("similarity_score"))


def replacement_coverage(tracks: DataFrame, matrix: DataFrame, similar: DataFrame) -> DataFrame:
    """How far every track gets: its numbers of similar tracks, stem matches and candidates,
    and as ``outcome`` the first step at which nothing is left."""
    labels = label_families(catalogue_labels(tracks))
    one = F.count(F.lit(1))
    found = similar.groupBy(F.col("query_id").alias("id")).agg(one.alias("similar_tracks"))
    swaps = (graded_pairs(tracks, matrix, similar, labels).groupBy(F.col("query_id").alias("id"))
             .agg(one.alias("stem_matches"), F.count_if(~family_clash()).alias("candidates")))
    usable = F.lit(False)
    for i in range(1, ORIGINAL_SLOTS + 1):
        usable = usable | (_non_empty(F.col(f"stem_{i}_type")) & _non_empty(F.col(f"stem_{i}_filename")))
    state = tracks.select("id", _has_vector(F.col("audio")).alias("audio"), usable.alias("usable"),
                          (_non_empty(F.col("key")) & F.coalesce(F.col("tempo") != 0, F.lit(False))).alias("placed"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("similar_tracks", "stem_matches", "candidates")]
    outcome = (F.when(~F.col("audio"), "no_audio").when(~F.col("placed"), "no_key_or_tempo")
               .when(~F.col("usable"), "no_usable_stem").when(F.col("similar_tracks") == 0, "no_similar_track")
               .when(F.col("stem_matches") == 0, "no_compatible_stem")
               .when(F.col("candidates") == 0, "only_family_clashes").otherwise("has_candidates"))
    return (state.join(found, "id", "left").join(swaps, "id", "left").select("id", "audio", "placed", "usable", *counts)
            .select("id", outcome.alias("outcome"), "similar_tracks", "stem_matches", "candidates"))


# ----------------------------------------------------------------------------- metadata

def with_track_path(tracks: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Tracks with their ``track_path``; those without a folder or file name have none and are left out."""
    return (tracks.where(_non_empty(F.col("folder")) & _non_empty(F.col("audio_filename")))
            .withColumn("track_path", _path(prefix, F.col("folder"), F.col("audio_filename"))))


def track_metadata(tracks: DataFrame, prefix: str = DEFAULT_PREFIX, default_source: str = DEFAULT_SOURCE) -> DataFrame:
    """One metadata row per track path, from the track with the smallest id; tracks
    without a folder or file name are left out; NULL text reads '' and a NULL source the
    default label. ``min_by`` keeps this a partial aggregation, so a path shared by many
    re-imported tracks never gathers in one task."""
    fields = F.struct(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("genre", "mood", "energy", "key")],
        "tempo", "audio_filename", "folder",
        F.coalesce(F.col("source"), F.lit(default_source)).alias("source"))
    return (with_track_path(tracks, prefix).groupBy("track_path").agg(F.min_by(fields, F.col("id")).alias("m"))
            .select("track_path", "m.*"))


def metadata_summary(metadata: DataFrame) -> DataFrame:
    """Track count, distinct genres, moods and keys ('' counts) and the tempo range."""
    return metadata.agg(
        F.count(F.lit(1)).alias("track_count"),
        F.count_distinct("genre").alias("genres"),
        F.count_distinct("mood").alias("moods"),
        F.count_distinct("key").alias("keys"),
        F.min("tempo").alias("min_tempo"), F.max("tempo").alias("max_tempo"))


