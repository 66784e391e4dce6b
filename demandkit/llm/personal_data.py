"""Find personal data: fixed patterns, and bootstrapped contexts that reveal further notations.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. These seeds teach the job which words stand beside which kind of
identifier. Looser patterns then collect everything that has an identifier's
form; where such a candidate is no seed, it counts as found if the words beside
it are reliable signs of one kind. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandkit.llm.storage import salted_join, saved

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats and the look-behinds only spare retries inside a run that can't match; \G is where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms of the same identifiers: addresses without a full domain or with a written-out @, and runs of digits.
FORMS = {
    "address": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9][A-Za-z0-9.-]*+",
    "number": r"(?<![0-9A-Za-z.])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![0-9A-Za-z])",
}
FORM_KINDS = {"address": ("email",), "number": ("ip", "card", "phone")}
#: A context is a reliable sign of a kind if it stands beside this many different identifiers of it, if they are this
#: share of what is decided there, and this share of everything there.
LEAST_SEEDS, LEAST_SHARE, LEAST_KNOWN = 5, 0.9, 0.5
#: What a number is if it's too long for a phone number and its check digit is wrong.
_NOTHING = "nothing"
_CONTEXT_CHARACTERS = 60


def _matches(text: Column, name: str, pattern: str) -> Column:
    """All matches of one pattern with what lies before and after each, as an array of structs."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    near = _CONTEXT_CHARACTERS
    return F.zip_with(found, F.transform(between, lambda gap, i: F.struct(
        F.char_length(gap).alias("gap"), F.right(gap, F.lit(near)).alias("before"),
        F.substring(F.get(between, i + 1), 1, near).alias("after"))), lambda value, gap: F.struct(
            F.lit(name).alias("name"), value.alias("value"), gap["gap"].alias("gap"),
            gap["before"].alias("before"), gap["after"].alias("after")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits' Luhn sum is a multiple of ten."""
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(backwards, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(name: Column, value: Column) -> Column:
    count = F.char_length(_digits(value))
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(name == "ip", value.rlike(rf"^{part}(\.{part}){{3}}$"))
            .when(name == "card", F.when(count.between(12, 19), _luhn(_digits(value))).otherwise(False))
            .when(name == "phone", count.between(9, 15)).otherwise(True))


def personal_data(docs: DataFrame) -> DataFrame:
    """Every piece of personal data in the whole texts, one row per span.

    Needs ``doc_id`` (distinct, not null) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``kind``, ``start`` and ``stop`` in code points
    (end exclusive), ``value``, and ``by_context``: false for matches of the
    fixed patterns, true for what only its surroundings gave away. Null, empty
    and clean texts give no row, and neither does an empty table.
    """
    text = F.col("text")
    named = [_matches(text, name, pattern) for name, pattern in (PATTERNS | FORMS).items()]
    # Only texts with a digit or an @ can hold any of it.
    found = (docs.where(text.rlike("[0-9@]") | text.contains("(at)") | text.contains("[at]"))
             .select("doc_id", F.explode(F.array(*named)).alias("matches"))
             .select("doc_id", F.posexplode("matches").alias("place", "match")).select("doc_id", "place", "match.*")
             .where("value IS NOT NULL"))  # after the last match there is only text
    so_far = Window.partitionBy("doc_id", "name").orderBy("place")
    stop = F.sum(F.col("gap") + F.char_length("value")).over(so_far)
    found = saved(found.withColumn("stop", stop).withColumn("start", F.col("stop") - F.char_length("value"))
                  .where(_valid(F.col("name"), F.col("value")))
                  .select("doc_id", "name", "start", "stop", "value", "before", "after"), "matches")
    base = found.where(F.col("name").isin(*KINDS)).select("doc_id", F.col("name").alias("kind"), "start", "stop", "value")
    return (base.withColumn("by_context", F.lit(False))
            .unionByName(_by_context(found.where(F.col("name").isin(*FORMS)), base).withColumn("by_context", F.lit(True))))


def _by_context(candidates: DataFrame, base: DataFrame) -> DataFrame:
    """Candidates that are no seeds but stand in contexts reliable for one kind."""
    seeds = base.select("doc_id", "kind", F.col("start").alias("from"), F.col("stop").alias("to"))
    overlap = [candidates["doc_id"] == seeds["doc_id"], F.col("start") < F.col("to"), F.col("from") < F.col("stop")]
    labelled = saved(candidates.join(seeds, overlap, "left").groupBy(
        candidates["doc_id"], "name", "start", "stop", "value", "before", "after").agg(F.min("kind").alias("kind")), "labelled")
    word = r"[\p{L}\p{N}_]+"
    contexts = F.array(
        F.concat(F.lit("before "), F.regexp_extract(F.lower("before"), rf"({word}[^\p{{L}}\p{{N}}]*)$", 1)),
        F.concat(F.lit("after "), F.regexp_extract(F.lower("after"), rf"^([^\p{{L}}\p{{N}}]*{word})", 1)))
    digits = _digits(F.col("value"))
    disproved = (F.col("name") == "number") & F.char_length(digits).between(16, 19) & ~_luhn(digits)
    edges = saved(labelled.select("name", F.lower("value").alias("instance"), F.coalesce("kind", F.when(disproved, _NOTHING)).alias("kind"),
                                  F.explode(contexts).alias("context"))
                  .groupBy("name", "instance", "context").agg(F.min("kind").alias("kind")), "edges")
    every = Window.partitionBy("name", "context")
    found: list[DataFrame] = []
    while not found or not found[-1].isEmpty():
        votes = edges.groupBy("name", "context", "kind").agg(F.count(F.lit(1)).alias("instances"))
        decided = F.sum(F.when(F.col("kind").isNotNull(), F.col("instances"))).over(every)
        reliable = saved(
            votes.withColumns({"share": F.col("instances") / decided, "known": F.col("instances") / F.sum("instances").over(every)})
            .where(f"kind <> '{_NOTHING}' AND instances >= {LEAST_SEEDS} AND share >= {LEAST_SHARE} AND known >= {LEAST_KNOWN}")
            .select(F.struct("name", "context").alias("place"), F.col("kind").alias("sign"), "share", "known"), "contexts")
        # An undecided instance takes the kind of its most reliable context and counts as known from then on.
        beside = salted_join(edges.where("kind IS NULL").select(F.struct("name", "context").alias("place"), "instance"),
                             reliable, "place", "instance")
        found.append(saved(beside.groupBy(F.col("place.name").alias("name"), "instance")
                    .agg(F.max(F.struct("share", "known", "sign"))["sign"].alias("learned")), "learned"))
        edges = saved(edges.join(found[-1], ["name", "instance"], "left")
                      .select("name", "instance", "context", F.coalesce("kind", "learned").alias("kind")), "edges")
    learned = reduce(DataFrame.unionByName, found).withColumnRenamed("name", "form")
    return (labelled.where("kind IS NULL").drop("kind")
            .join(learned, (F.col("name") == F.col("form")) & (F.lower("value") == F.col("instance")))
            .select("doc_id", F.col("learned").alias("kind"), "start", "stop", "value"))
