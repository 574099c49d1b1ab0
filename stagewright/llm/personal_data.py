"""Find personal data by its form, and unseen identifiers by the words around them.

E-mail addresses, IP addresses, card numbers and phone numbers have forms of their own. These are the seeds. The words
around a seed make patterns ("call me _", "at _ or"); a pattern whose places mostly hold identifiers of one kind is
trusted, and what else stands in such places becomes known as that kind too, which can earn trust for further patterns.
After a few rounds every word with a digit or an at sign that stands in a trusted place is an identifier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewright.llm.rows import checkpointed

#: Forms by kind. A start within a run of fitting characters is ruled out, so that long runs cost no more than others.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
#: What a text must hold before its matches are sought.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Words that may be identifiers: six characters or more, with a digit or an at sign.
_WORD = r"[^\x20\x09-\x0D:=;,\x22'()<>\[\]|]"
_CANDIDATE = rf"(?<!{_WORD})(?={_WORD}*[0-9@]){_WORD}{{6,}}+"
_IP_PARTS = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}\z"
#: Characters searched for neighbouring words on either side.
_NEAR = 64

ROUNDS = 3
#: Known identifiers of one kind that a trusted pattern holds at least, and their share of all that it holds.
MIN_KNOWN = 3.0
MIN_SHARE = 0.8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _total(sizes: Column, first: Column, n: Column) -> Column:
    return F.aggregate(F.slice(sizes, first, n), F.lit(0), lambda a, b: a + b)


def _totals_before(sizes: Column) -> Column:
    """For each element the sum of those before it, by way of sums over 64 elements."""
    blocks = F.sequence(F.lit(0), F.shiftright(F.size(sizes), 6))
    return _let(
        F.transform(blocks, lambda b: _total(sizes, b * 64 + 1, F.lit(64))),
        lambda sums: _let(
            F.transform(sums, lambda _, b: _total(sums, F.lit(1), b)),
            lambda totals: F.transform(
                sizes,
                lambda _, i: totals[F.shiftright(i, 6)] + _total(sizes, F.shiftright(i, 6) * 64 + 1, i.bitwiseAND(63)),
            ),
        ),
    )


def _matches(text: Column, form: str, fields: Callable[[Column, Column, Column, Column], Column]) -> Column:
    """``fields(start, value, text before, text after)`` for each match of ``form``, from left to right."""

    def placed(cut: Column) -> Column:
        found, gaps = cut["found"], cut["gaps"]
        sizes = F.transform(found, lambda value, i: F.length(gaps[i]) + F.length(value))
        return _let(_let(sizes, _totals_before), lambda totals: F.transform(
            found, lambda value, i: fields(totals[i] + F.length(gaps[i]), value, gaps[i], gaps[i + 1])
        ))

    cut = F.struct(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("found"), F.split(text, form, -1).alias("gaps"))
    return _let(cut, placed)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def _span(kind: Column, start: Column, end: Column, learned: bool) -> Column:
    return F.struct(
        kind.cast("int").alias("nth_kind"), start.cast("long").alias("start"), end.cast("long").alias("end"), F.lit(learned).alias("learned")
    )


def spans_by_form(text: Column) -> Column:
    """All spans that have the form of a kind, by kind and place."""
    nothing = F.array().cast("array<struct<nth_kind:int,start:bigint,end:bigint,learned:boolean>>")

    def spans(n: int, kind: str) -> Column:
        each = _matches(text, FORMS[kind], lambda start, value, *_: F.struct(start.alias("start"), value.alias("value")))
        valid = F.filter(each, lambda m: _valid(kind, m["value"]))
        found = F.transform(valid, lambda m: _span(F.lit(n), m["start"], m["start"] + F.length(m["value"]), False))
        return F.when(text.rlike(_HINTS[kind]), found).otherwise(nothing)

    return F.concat(*[spans(n, kind) for n, kind in enumerate(KINDS)])


def _mentions(text: Column) -> Column:
    """Seeds (with their kind) and other candidates, each with the patterns that it stands in."""

    def mention(start: Column, value: Column, before: Column, after: Column) -> Column:
        words = lambda side: F.filter(F.split(F.lower(side), r"[\x20\x09-\x0D]+"), lambda w: w != "")
        core = F.regexp_extract(value, r"(?s)[\p{L}\p{N}+](?:.*[\p{L}\p{N}])?", 0)
        left, right = words(F.right(before, F.lit(_NEAR))), words(F.left(after, F.lit(_NEAR)))
        one, two, then = F.get(F.reverse(left), F.lit(0)), F.get(F.reverse(left), F.lit(1)), F.get(right, F.lit(0))
        kind = F.coalesce(*[F.when(value.rlike(rf"\A(?:{form})\z") & _valid(k, value), n) for n, (k, form) in enumerate(FORMS.items())])
        begin = start + F.position(core, value) - 1
        return F.struct(
            kind.alias("nth_kind"), begin.alias("start"), (begin + F.length(core)).alias("end"), F.lower(core).alias("value"),
            F.array_compact(F.array(F.concat(two, F.lit(" "), one, F.lit(" _")), F.concat(one, F.lit(" _ "), then))).alias("patterns"),
        )

    form = "|".join([FORMS["phone"], FORMS["email"], FORMS["ip"], FORMS["card"], _CANDIDATE])
    return F.filter(_matches(text, form, mention), lambda m: F.length(m["value"]) >= 6)


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS, min_known: float = MIN_KNOWN, min_share: float = MIN_SHARE) -> DataFrame:
    """(pattern, nth_kind, share) for the patterns that mostly hold identifiers of one kind.

    ``mentions`` has pattern, value and nth_kind (null where the form tells nothing). Each value counts once in each pattern.
    """
    edges = checkpointed(mentions.groupBy("pattern", "value").agg(F.max("nth_kind").alias("nth_kind")))
    seeds = edges.where("nth_kind is not null").select("value", "nth_kind", F.lit(1.0).alias("trust")).distinct()
    others = edges.where("nth_kind is null").select("pattern", "value")
    known, trusted = seeds, None
    for _ in range(rounds):
        totals = [F.sum(F.when(F.col("nth_kind") == n, F.col("trust")).otherwise(0.0)) for n in range(len(KINDS))]
        best = F.array_max(F.array(*[F.struct(total.alias("total"), F.lit(-n).alias("kind")) for n, total in enumerate(totals)]))
        held = edges.select("pattern", "value").join(known, "value", "left").groupBy("pattern").agg(F.count("*").alias("n"), best.alias("best"))
        share = F.col("best.total") / F.col("n")
        trusted = checkpointed(
            held.where((F.col("best.total") >= min_known) & (share >= min_share))
            .select("pattern", (-F.col("best.kind")).alias("nth_kind"), share.alias("share"))
        )
        learned = others.join(trusted, "pattern").groupBy("value").agg(F.max(F.struct("share", "nth_kind")).alias("by"))
        known = seeds.unionByName(learned.select("value", "by.nth_kind", F.col("by.share").alias("trust")))
    return trusted


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS, min_known: float = MIN_KNOWN, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: what in its whole text is personal data.

    A span has ``nth_kind`` (index into ``KINDS``), ``start`` and ``end`` (in characters, end exclusive) and ``learned``:
    false if its form gives it away, true if only its surroundings do. Spans sort by kind and start. Learned spans never
    overlap others. Patterns are learned from all of ``docs``.

    Null and empty texts have no spans. Rows with equal doc_id (null included) and text have equal spans. Columns other
    than doc_id and text are ignored. Very long texts are searched whole. An empty table gives an empty one.
    """
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scanned = checkpointed(read.select(
        "doc_id", F.xxhash64("text").alias("content"), spans_by_form(F.col("text")).alias("formal"),
        F.when(F.col("text").rlike("[0-9@]"), _mentions(F.col("text"))).alias("mentions"),
    ))
    mentions = scanned.select("doc_id", "content", F.explode("mentions").alias("m")).select("doc_id", "content", "m.*")
    placed = mentions.withColumn("pattern", F.explode("patterns")).drop("patterns")
    trusted = trusted_patterns(placed, rounds, min_known, min_share)
    learned = (
        placed.where("nth_kind is null").drop("nth_kind").join(trusted, "pattern")
        .groupBy("doc_id", "content", "start", "end").agg(F.max(F.struct("share", "nth_kind"))["nth_kind"].alias("nth_kind"))
        .groupBy(F.col("doc_id").alias("in_doc"), F.col("content").alias("in_content"))
        .agg(F.collect_list(_span(F.col("nth_kind"), F.col("start"), F.col("end"), True)).alias("learned"))
    )
    joined = scanned.join(learned, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("content") == F.col("in_content")), "left")
    overlaps = lambda a: F.exists("formal", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))
    added = F.filter("learned", lambda a: ~overlaps(a))
    return joined.select("doc_id", F.when(F.size(added) > 0, F.array_sort(F.concat("formal", added))).otherwise(F.col("formal")).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["nth_kind"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind and a hash of the spans found by form, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    formal = F.filter("spans", lambda s: ~s["learned"])
    kinds = F.transform(formal, lambda s: s["nth_kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(formal), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
