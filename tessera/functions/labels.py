"""Instrument labels: canonical form and instrument family of free-text stem types.

Both are plain column expressions. The rewrite rules and the family dictionary are data,
kept in their fixed order because order changes results: each rule rewrites the output
of the previous one, and the first dictionary key that matches wins. Patterns carry the
``(?U)`` flag so word boundaries, ``\\w`` and ``\\s`` are Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Whole words removed before the rewrites: they describe the sound, not the instrument.
DROPPED_WORDS = r"\b(full|dry|wet|clean|distorted|heavy|light|soft|hard)\b"

# The ordered phrase rewrites (pattern -> replacement), applied once each, in this order.
REWRITE_RULES = [
    # piano
    (r"\b(acoustic\s*piano|grand\s*piano|upright\s*piano)\b", "piano"),
    (r"\bpno\b", "piano"),
    (r"\bgrand\b", "piano"),
    # electric piano
    (r"\b(electric\s*piano|e\.?piano|e\.?p\.?)\b", "ep"),
    (r"\b(fender\s*)?rhodes\b", "rhodes"),
    (r"\b(wurlitzer|wurly)\b", "wurli"),
    # bass
    (r"\b(acoustic\s*bass|upright\s*bass|double\s*bass|standup\s*bass)\b", "upright bass"),
    (r"\b(electric\s*bass|bass\s*guitar|e\.?bass)\b", "electric bass"),
    (r"\b(synthesizer\s*bass|synth\s*bass|sub\s*bass)\b", "synth bass"),
    (r"\b(808\s*bass|808\s*sub)\b", "808"),
    # guitar
    (r"\b(acoustic\s*guitar|nylon\s*guitar|classical\s*guitar)\b", "nylon"),
    (r"\b(steel\s*string|steel\s*guitar|acoustic\s*steel)\b", "steel"),
    (r"\b(electric\s*guitar|e\.?guitar)\b", "electric clean"),
    (r"\b(jazz\s*guitar|clean\s*guitar)\b", "jazz"),
    (r"\b(muted\s*guitar|palm\s*muted)\b", "muted"),
    # drums
    (r"\b(drum\s*kit|full\s*kit|acoustic\s*drums|live\s*drums)\b", "full kit"),
    (r"\b(808\s*drums|tr\-?808|drum\s*machine)\b", "808 drums"),
    (r"\b(percussion\s*loops?|perc\s*loops?)\b", "perc loops"),
    (r"\b(percussion|percussive)\b", "perc"),
    # synth
    (r"\b(pluck\s*lead|plucked\s*lead)\b", "pluck lead"),
    (r"\b(saw\s*lead|sawtooth\s*lead)\b", "saw lead"),
    (r"\b(arp\s*lead|arpeggio\s*lead|arpeggiated\s*lead)\b", "arp-lead"),
    (r"\b(synthesizer|synth)\b", "synth"),
    # organ
    (r"\b(hammond\s*organ|b3\s*organ)\b", "organ"),
    (r"\b(clavinet|clav)\b", "clav"),
]

# The family dictionary: families in order, each with its keys in order. A key listed
# under two families keeps its first position and takes the later family.
FAMILY_KEYS = [
    ("Keys", [
        "piano", "pno", "grand", "upright", "acoustic piano", "grand piano", "upright piano",
        "ep", "electric piano", "e.piano", "e.p", "epiano",
        "rhodes", "fender rhodes", "wurli", "wurlitzer", "wurly",
        "organ", "hammond", "hammond organ", "b3", "b3 organ",
        "clav", "clavinet", "clavichord",
        "keyboard", "keyboards", "keys"]),
    ("Chords", ["chords", "chord", "progression", "harmony", "harmonic"]),
    ("Pad", [
        "pad", "pads", "string pad", "synth pad", "atmospheric", "ambient",
        "strings", "string section", "orchestra", "orchestral", "padss"]),
    ("Lead", [
        "pluck lead", "pluck", "plucked lead", "plucked",
        "saw lead", "saw", "sawtooth", "sawtooth lead",
        "arp-lead", "arp lead", "arp", "arpeggio", "arpeggiated",
        "lead", "synth lead", "synthesizer lead", "melody"]),
    ("Guitar", [
        "nylon", "classical", "nylon guitar", "classical guitar", "acoustic guitar",
        "steel", "steel string", "steel guitar", "acoustic steel",
        "electric clean", "electric guitar", "e.guitar", "clean guitar", "clean",
        "jazz", "jazz guitar", "hollow body",
        "muted", "muted guitar", "palm muted", "palm muting",
        "guitar", "gtr"]),
    ("Bass", [
        "electric bass", "bass guitar", "e.bass", "ebass", "electric",
        "upright bass", "acoustic bass", "double bass", "standup bass", "upright",
        "synth bass", "synthesizer bass", "sub bass", "analog bass",
        "808", "808 bass", "808 sub", "tr-808", "drum machine bass",
        "bass"]),
    ("Drums", [
        "full kit", "drum kit", "acoustic drums", "live drums", "kit",
        "808 drums", "tr-808", "drum machine", "electronic drums",
        "perc loops", "percussion loops", "perc", "percussion", "percussive",
        "drums", "drum", "kick", "snare", "hihat", "hi-hat", "cymbal"]),
]


def family_dictionary() -> dict[str, str]:
    """Key -> family in dictionary order (first position, last assignment)."""
    mapping: dict[str, str] = {}
    for family, keys in FAMILY_KEYS:
        for key in keys:
            mapping[key] = family
    return mapping


def _u(pattern: str) -> str:
    return "(?U)" + pattern


def normalize_label(label: Column) -> Column:
    """Canonical form of an instrument label; NULL or empty gives ''. Applied once: the
    rules are not idempotent ('Drum Kit' -> 'full kit', but 'Full Kit' -> 'kit')."""
    out = F.regexp_replace(F.lower(label), _u(r"^\s+|\s+$"), "")
    out = F.regexp_replace(out, _u(DROPPED_WORDS), "")
    for pattern, replacement in REWRITE_RULES:
        out = F.regexp_replace(out, _u(pattern), replacement)
    out = F.regexp_replace(out, _u(r"[^\w\s\-]"), " ")
    out = F.regexp_replace(out, _u(r"\s+"), " ")
    out = F.regexp_replace(out, _u(r"^\s+|\s+$"), "")
    return F.when(label.isNull() | (label == ""), F.lit("")).otherwise(out)


_NORMALIZED_KEYS: list[tuple[str, str, str]] = []


def normalized_dictionary() -> list[tuple[str, str, str]]:
    """(key, normalized key, family) in dictionary order. The fixed dictionary's keys are
    normalized once per process by Spark itself, with the same expression as labels."""
    if not _NORMALIZED_KEYS:
        spark = SparkSession.active()
        mapping = family_dictionary()
        keys = spark.createDataFrame([(i, k) for i, k in enumerate(mapping)], "ordinal int, key string")
        rows = keys.select("ordinal", "key", normalize_label(F.col("key")).alias("n")).collect()
        _NORMALIZED_KEYS.extend((r.key, r.n, mapping[r.key]) for r in sorted(rows, key=lambda r: r.ordinal))
    return list(_NORMALIZED_KEYS)


def label_family(label: Column, normalized: Column | None = None) -> Column:
    """Instrument family of a raw label: the family of the key equal to the normalized
    label; else of the first key whose non-empty normalized form contains it or is
    contained in it; else of its first word that is a key; else NULL (also for a NULL or
    empty label)."""
    n = normalized if normalized is not None else normalize_label(label)
    entries = normalized_dictionary()
    lookup = F.create_map(*[F.lit(x) for key, _, family in entries for x in (key, family)])
    exact = F.try_element_at(lookup, n)
    partial = None
    for _, nk, family in entries:
        if not nk:
            continue
        cond = F.lit(nk).contains(n) | n.contains(F.lit(nk))
        partial = F.when(cond, F.lit(family)) if partial is None else partial.when(cond, F.lit(family))
    keys = F.array(*[F.lit(key) for key, _, _ in entries])
    first_word = F.try_element_at(F.filter(F.split(n, " "), lambda w: F.array_contains(keys, w)), F.lit(1))
    by_word = F.when(first_word.isNotNull(), F.try_element_at(lookup, first_word))
    found = F.when(F.map_contains_key(lookup, n), exact).otherwise(F.coalesce(partial, by_word))
    return F.when(label.isNull() | (label == ""), F.lit(None).cast("string")).otherwise(found)


def cut_type(stem_type: Column) -> Column:
    """A stem type cut before its first ' (' ('Piano (left)' -> 'Piano')."""
    return F.substring_index(stem_type, " (", 1)
