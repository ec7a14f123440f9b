"""Finding and removing personal data, with terms that give it away.

Patterns find email addresses, IP addresses, card and phone numbers.  Removing
those alone can leave a name beside them that still tells whose they were.  So the
corpus is asked how strongly each term near a protected value reveals it: of all
places where the term stands, the share next to that value is the probability of
the value given the term, and its negative logarithm is how many bits remain
unknown.  Terms that leave at most ``UNKNOWN_BITS`` are removed everywhere.

Most words that stand beside a value once do so by chance.  How much of a count is
chance is estimated from the whole corpus (absolute discounting): of all pairs of a
term and a value, the more were seen only once, the less a single sighting counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.frames import WHITE_SPACE, materialise

#: Kinds in the order of reports, with their patterns.  Possessive repeats and the
#: checks of what stands before a match only keep the search linear on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a match of each kind must also fulfil, for ``s.value``.
CONDITIONS = {
    "email": "true",
    "ip": "forall(split(s.value, '[.]'), p -> length(ltrim('0', p)) <= 3 AND int(right(p, 3)) <= 255)",
    "card": "length(regexp_replace(s.value, '[^0-9]', '')) BETWEEN 16 AND 19 AND luhn_check(regexp_replace(s.value, '[^0-9]', ''))",
    "phone": "length(regexp_replace(s.value, '[^0-9]', '')) BETWEEN 8 AND 15",
}
#: A character that every match of the kind has, to pass over texts without it.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

#: Words on either side of a value that can give it away.
NEAR_WORDS = 5
UNKNOWN_BITS = 1.0
PUNCTUATION = ".,;:!?()[]{}\"'`<>*|"
SPAN = "struct<kind: string, start: int, end: int, value: string>"


def spans_of(text: Column, kind: str) -> Column:
    """Valid matches of one kind, leftmost first and not overlapping, with their places in code points."""
    pattern = F.lit(PATTERNS[kind])
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1)
    placed = F.aggregate(
        F.arrays_zip(found.alias("value"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        lambda a, m: F.struct(
            (a.at + F.length(m.gap) + F.length(m.value)).alias("at"),
            F.concat(a.spans, F.array(F.struct(
                F.lit(kind).alias("kind"), (a.at + F.length(m.gap)).alias("start"),
                (a.at + F.length(m.gap) + F.length(m.value)).alias("end"), m.value.alias("value"),
            ))).alias("spans"),
        ),
        lambda a: a.spans,
    )
    possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True)
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(possible & (F.size(found) > 0), placed).otherwise(none)


def bare_word(word: Column) -> Column:
    return F.lower(F.btrim(word, F.lit(PUNCTUATION)))


def find_private_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data of each document (doc_id, text).

    Returns doc_id, ``digest`` (hash of the text, which tells rows of one id apart),
    ``base`` (matches of the patterns: kind, start, end, value; by kind and start)
    and ``terms`` (revealing terms, same fields, by start).  Null texts are empty;
    every input row gives one row.  Other columns are ignored.
    """
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    kinds = rows.select("doc_id", "digest", "text", *[spans_of(F.col("text"), k).alias(k) for k in PATTERNS])
    valid = F.concat(*[F.expr(f"filter({k}, s -> {CONDITIONS[k]})") for k in PATTERNS])
    spaces = lambda c: F.translate(c, "\t\n\x0b\x0c\r", " " * 5)
    around = F.transform("base", lambda s: F.struct(
        F.concat_ws(":", s.kind, F.lower(s.value)).alias("entity"),
        F.concat_ws(
            " ", F.substring_index(spaces(F.substr(F.col("text"), F.greatest(s.start - 199, F.lit(1)), F.least(s.start, F.lit(200)))), " ", -1 - NEAR_WORDS),
            F.substring_index(spaces(F.substr(F.col("text"), s.end + 1, F.lit(200))), " ", 1 + NEAR_WORDS),
        ).alias("context"),
    ))
    found = kinds.select("doc_id", "digest", "text", valid.alias("base"))
    found = materialise(found.select("doc_id", "digest", "base", around.alias("near")), "private-base")
    terms = revealing_terms(rows, found)
    own = found.select("doc_id", "digest", "base")
    # Parts of a neighbouring number can be terms too, but are covered where they belong to it.
    apart = F.expr("filter(terms, t -> NOT exists(base, s -> t.start < s.end AND s.start < t.end))")
    return own.join(terms, F.expr("doc_id <=> _doc AND digest = _digest"), "left").select(
        "doc_id", "digest", "base", F.coalesce(apart, F.array().cast(f"array<{SPAN}>")).alias("terms")
    )


def revealing_terms(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Where terms stand that reveal a protected value: _doc, _digest and ``terms``, one row per document that has any."""
    near = found.select(F.explode("near").alias("n")).select("n.entity", F.explode(F.split("n.context", " ")).alias("word"))
    near = near.select("entity", bare_word(F.col("word")).alias("term")).where(F.col("term").rlike(r"^[\p{L}\p{N}][\p{L}\p{M}\p{N}._'-]+$"))
    pairs = materialise(near.groupBy("entity", "term").agg(F.count("*").alias("together")), "private-pairs")
    once, twice = pairs.agg(F.count_if(F.col("together") == 1), F.count_if(F.col("together") == 2)).first()
    chance = once / max(1, once + 2 * twice)
    unknown = lambda together, anywhere: -F.log2((together - chance) / anywhere)
    # A term stands at least as often anywhere as near one value, so those that fail here can't reveal any.
    candidates = pairs.groupBy("term").agg(F.max("together").alias("together")).where(unknown(F.col("together"), F.col("together")) <= UNKNOWN_BITS)
    candidates = materialise(candidates, "private-terms")
    words = rows.select(
        F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest"),
        F.posexplode(F.split(F.col("text"), WHITE_SPACE)).alias("place", "word"),
    ).select("_doc", "_digest", "place", bare_word(F.col("word")).alias("term"))
    # Most candidates are common words, so they are counted first and only revealing terms are located.
    anywhere = words.join(candidates, "term").groupBy("term", "together").agg(F.count("*").alias("anywhere"))
    # A word between two places of one value was counted for both.
    together = F.least("together", "anywhere")
    revealing = materialise(anywhere.where(unknown(together, F.col("anywhere")) <= UNKNOWN_BITS).select("term"), "private-revealing")
    hits = words.join(revealing, "term").groupBy("_doc", "_digest").agg(F.array_sort(F.collect_set("place")).alias("places"))
    hits = materialise(hits, "private-places")
    # Words are parted by single characters, so a word starts behind all words before it and one character each.
    word = F.split(F.col("text"), WHITE_SPACE)
    start = lambda p: F.length(F.array_join(F.slice(word, F.lit(1), p), " ")) + F.when(p > 0, 1).otherwise(0)
    inner = lambda p: F.length(F.element_at(word, p + 1)) - F.length(F.ltrim(F.element_at(word, p + 1), F.lit(PUNCTUATION)))
    bare = lambda p: F.btrim(F.element_at(word, p + 1), F.lit(PUNCTUATION))
    span = lambda p: F.struct(
        F.lit("term").alias("kind"), (start(p) + inner(p)).alias("start"), (start(p) + inner(p) + F.length(bare(p))).alias("end"), bare(p).alias("value")
    )
    found = rows.join(hits, F.expr("_doc <=> doc_id AND _digest = digest"))
    return found.select("_doc", "_digest", F.transform("places", span).alias("terms")).dropDuplicates(["_doc", "_digest"])


def redact(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind in brackets; a span inside or across an earlier one widens it."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    done = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a.at, s.end).alias("at"),
            F.when(s.start < a.at, a.out).otherwise(F.concat(a.out, F.substr(text, a.at + 1, s.start - a.at), F.lit("["), s.kind, F.lit("]"))).alias("out"),
        ),
    )
    return F.concat(done.out, F.substr(text, done.at + 1, F.length(text)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
