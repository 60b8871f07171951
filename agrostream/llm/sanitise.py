"""Personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each such
value is a protected entity. A word discloses it if seeing the word tells nearly as much
as the value itself: the pointwise mutual information of the two, estimated from the
different texts that hold them, comes close to the information content of the entity.
Personal data is generalised to its kind, and disclosing words are removed.

All steps are built-in column functions. Positions follow from the lengths of the text
between the matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrostream.llm.tables import hash128, materialise

#: Each pattern starts where the plain one would find its leftmost match: at the beginning of a
#: run of its characters, or where the last match ended. That saves trying every character.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
#: Whole runs of 14 to 19 digits; longer and shorter ones fail as a whole.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Words of letters only, between white space, perhaps with a closing sign.
TERM_START, TERM_END = r"(?<![^\x20\x09-\x0D])", r"(?=[.,;:!?]?(?:[\x20\x09-\x0D]|\z))"
TERM = rf"{TERM_START}\p{{L}}{{3,}}+{TERM_END}"
KINDS = ("email", "ip", "card", "phone", "term")
#: Two hashes that identify a text.
KEY = ["_row1", "_row2"]
#: So many made-up sightings of a word, in which it meets an entity only as often as chance has it.
PRIOR = 0.5
#: Texts are rewritten in blocks of so many characters, since finding a place takes a walk from the start.
BLOCK = 4096


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    def weigh(digit: Column, i: Column) -> Column:
        number = digit.cast("int")
        double = number * 2
        return F.when((F.length(digits) - i) % 2 == 0, F.when(double > 9, double - 9).otherwise(double)).otherwise(number)

    return F.aggregate(F.transform(F.split(digits, ""), weigh), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match is of its kind, beyond its pattern."""
    digits = _digits(value)
    parts_fit = F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(kind == "ip", parts_fit)
        .when(kind == "card", _luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True))


def _patterns() -> dict[str, tuple[Column, Column]]:
    """The pattern of each kind of personal data, and a cheap condition that texts with a match fulfil."""
    digit = F.col("text").rlike("[0-9]")
    return {"email": (F.lit(EMAIL), F.contains("text", F.lit("@"))), "ip": (F.lit(IP), digit), "card": (F.lit(CARD), digit),
            "phone": (F.lit(PHONE), F.contains("text", F.lit("+")))}


def _personal() -> Column:
    """Whether ``text`` holds personal data."""
    def holds(kind: str, pattern: Column, possible: Column) -> Column:
        return possible & F.exists(F.regexp_extract_all("text", pattern, F.lit(0)), lambda value: _valid(F.lit(kind), value))

    return F.coalesce(reduce(Column.__or__, [holds(k, *p) for k, p in _patterns().items()]), F.lit(False))


def _matches(texts: DataFrame, patterns: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``(key, kind, start, end, value)`` of all matches; ``texts`` has each key once, and ``text``."""
    def found(pattern: Column, possible: Column) -> Column:
        values = F.regexp_extract_all("text", pattern, F.lit(0))
        gaps = F.transform(F.split("text", pattern, -1), F.length)
        return F.when(possible, F.arrays_zip(gaps.alias("gap"), values.alias("value")))

    each = F.array(*[F.struct(F.lit(k).alias("kind"), found(p, c).alias("found")) for k, (p, c) in patterns.items()])
    hits = (
        texts.select(*KEY, F.explode(each).alias("k")).where(F.size("k.found") > 1)
        .select(*KEY, "k.kind", F.posexplode("k.found").alias("n", "m"))
        .select(*KEY, "kind", "n", "m.gap", "m.value").where("value is not null")
    )
    before = Window.partitionBy(*KEY, "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(before)
    return hits.select(*KEY, "kind", end.alias("end"), "value").select(
        *KEY, "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value")


def _forms() -> Column:
    """The different words of ``text`` as they are written."""
    return F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))


def disclosing_terms(entities: DataFrame, texts: DataFrame, rows: DataFrame, threshold: float) -> DataFrame:
    """Matches of the words that disclose an entity of their text.

    ``entities`` has the key and ``value`` of personal data, ``texts`` the texts that hold it,
    ``rows`` the whole corpus. A word discloses a value if their mutual information reaches
    ``threshold`` times the information content of the value. All counts are of different texts.
    """
    words = F.array_distinct(F.transform(_forms(), F.lower))
    # Entities of the same texts are disclosed by the same words, so they count as one.
    held = entities.select(*KEY, "value").distinct()
    same = ["_set1", "_set2", "with_value"]
    sets = held.groupBy("value").agg(F.bit_xor("_row1").alias("_set1"), F.bit_xor("_row2").alias("_set2"), F.count("*").alias("with_value"))
    held = held.join(sets, "value").select(*KEY, *same).distinct()

    corpus = rows.where("text is not null")
    total = float(max(corpus.select(*KEY).distinct().count(), 2))
    everywhere = (
        corpus.select(*KEY, F.array_join(words, " ").alias("words")).distinct()
        .select(F.explode(F.split("words", " ")).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    )

    def discloses(both: Column) -> Column:
        share = F.col("with_value") / total
        mutual = F.log((both + PRIOR * share) / (F.col("with_term") + PRIOR) / share)
        return (mutual > 0) & (mutual >= -threshold * F.log(share))

    # Most words are too common to disclose a value, even if they stood in all of its texts.
    pairs = materialise(
        texts.select(*KEY, F.explode(words).alias("term")).join(held, KEY).join(everywhere, "term")
        .where(discloses(F.least("with_value", "with_term"))), "pairs")
    telling = pairs.groupBy(*same, "term", "with_term").agg(F.count("*").alias("both")).where(discloses(F.col("both")))
    marked = pairs.join(telling.select(*same, "term"), [*same, "term"]).groupBy(*KEY).agg(F.collect_set("term").alias("terms"))
    forms = F.filter(_forms(), lambda form: F.array_contains("terms", F.lower(form)))
    pattern = F.concat(F.lit(f"{TERM_START}(?:"), F.array_join(forms, "|"), F.lit(f"){TERM_END}"))
    return _matches(texts.join(marked, KEY).withColumn("pattern", pattern), {"term": (F.col("pattern"), F.lit(True))})


def _rewritten(text: Column, spans: Column) -> Column:
    """``text`` with its personal data generalised to ``[kind]`` and its disclosing words removed.

    Each span also has ``before``, where the spans before it end. Spans that overlap count as one.
    """
    def rewrite(block: Column, i: Column) -> Column:
        first = i * BLOCK
        last = first + F.length(block)
        here = F.filter(spans, lambda s: (s.end > first) & (s.start < last))

        def kept(start: Column, end: Column) -> Column:
            return F.substr(block, (start - first + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

        def piece(s: Column) -> Column:
            start = F.greatest(s.before, first)
            label = F.when((s.start >= start) & (s.kind != "term"), F.concat(F.lit("["), s.kind, F.lit("]"))).otherwise("")
            return F.concat(kept(start, s.start), label)

        done = F.greatest(F.array_max(F.transform(here, lambda s: s.end)), first)
        return F.concat(F.array_join(F.transform(here, piece), ""), kept(done, last))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.array_join(F.transform(blocks, rewrite), "")


def sanitise_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9) -> DataFrame:
    """``(id_col, text_col, spans)`` for every row: the text without personal data, and what was found in it.

    ``spans`` is an array of ``(start, rank, kind, end, value)`` in order of start, then of
    :data:`KINDS`; positions are code points of the given text, the end exclusive. Matches of
    one kind never overlap; those of different kinds may. Null and empty texts have an empty
    array. Repeated rows each get their spans.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("_id"), *hash128(text, *KEY), text.alias("text"))
    texts = materialise(rows.where(_personal()).select(*KEY, "text").distinct(), "texts")
    base = _matches(texts, _patterns())
    base = materialise(base.where(_valid(F.col("kind"), F.col("value"))), "spans")
    found = base.union(disclosing_terms(base, texts, rows, threshold).select(*base.columns))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    earlier = Window.partitionBy(*KEY).orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        found.withColumn("rank", rank).withColumn("before", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end", "value", "before"))).alias("spans"))
    )
    done = texts.join(spans, KEY).select(
        *KEY, _rewritten(F.col("text"), F.col("spans")).alias("text"),
        F.transform("spans", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "kind", "end", "value")])).alias("spans"))
    none = F.expr("CAST(array() AS array<struct<start: bigint, rank: bigint, kind: string, end: bigint, value: string>>)")
    private = rows.where(_personal()).select("_id", *KEY).join(done, KEY).select("_id", "text", "spans")
    return rows.where(~_personal()).select("_id", "text", none.alias("spans")).union(private).toDF(id_col, text_col, "spans")


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9) -> DataFrame:
    """``(id_col, spans)`` for every row, as :func:`sanitise_texts` finds them."""
    return sanitise_texts(docs, id_col, text_col, threshold).select(id_col, "spans")
