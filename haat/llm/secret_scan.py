"""Secrets in texts, with credentials that are spread over several parts linked.

Some spans are secrets by themselves: values assigned to a secret's name, cloud access
identifiers and long hexadecimal strings. Others mean something only together, such as
an account name with a random-looking string near it. These weak candidates are joined
on overlapping intervals of text and reported only where complementary parts meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.llm.text import plain_text, read_table, written

# Kind, pattern, group whose length counts, least length, and the role the span has in a credential.
STRONG = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     2, 8, "secret"),
    ("access", r"AKIA[A-Z0-9]+", 0, 16, "identifier"),
    ("hex", r"[0-9a-f]{32,}", 0, 32, "secret"),
]
WEAK = [
    ("account", r"""(?i)\b(access_?key_?id|account_?id|client_?id|user_?name|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
     2, 4, "identifier"),
    ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}",
     0, 20, "secret"),
    ("endpoint", r"""https?://[^\s"'<>]+""", 0, 12, "endpoint"),
    # The user name of an address that also holds a password.
    ("user", r"""(?<=://)[^\s"'<>/:@]+(?=:[^\s"'<>/@]+@)""", 0, 1, "login"),
]
COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier", "login", "endpoint"], "endpoint": ["secret", "login"],
               "login": ["secret", "endpoint"]}
# Kinds that name what they are, so that inside an address they are parts of their own.
NAMED = ["assign", "user"]
SCOPE = 200

SPAN = "struct<start:int,rank:int,kind:string,end:int,role:string>"


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int, role: str) -> Column:
    """Places of all leftmost non-overlapping matches whose ``group`` has ``least`` characters, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # A match starts where the texts between matches and the matches before it end.
    step = F.transform(F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("match"), counted.alias("part")),
                       lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("match"),
                                          F.length(x["part"]).alias("part")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        (begin + x["match"]).alias("end"), F.lit(role).alias("role"))
        return F.struct((begin + F.coalesce(x["match"], F.lit(0))).alias("at"), F.when(
            x["part"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(step, start, add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def link_parts(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak spans with a complementary part within ``scope`` characters: ``row``, ``linked``.

    ``found`` has row, strong and weak. Spans meet by equal cells of ``scope``
    characters, each span in all that it touches and its partners in the neighbouring
    cells too, so a text full of candidates is never compared with itself as a whole.
    Parts lie side by side, or a named one stands inside an address; other spans that
    overlap are two readings of one value.
    """
    cell, last = F.floor(F.col("span.start") / scope), F.floor(F.col("span.end") / scope)
    weak = found.select("row", F.explode("weak").alias("span")).withColumn("cell", F.explode(F.sequence(cell, last)))
    wanted = F.create_map(*(part for role, others in COMPLEMENTS.items()
                            for part in (F.lit(role), F.array(*map(F.lit, others)))))
    partners = found.filter(F.size("weak") > 0).select("row", F.explode(F.concat("strong", "weak")).alias("span")).select(
        F.col("row").alias("of"), F.col("span").alias("other"),
        F.explode(F.sequence(cell - 1, last + 1)).alias("near"))
    apart = F.greatest(F.col("span.start") - F.col("other.end"), F.col("other.start") - F.col("span.end"))
    inside = ((F.col("span.role") == "endpoint") & F.col("other.kind").isin(NAMED)) | (
        (F.col("other.role") == "endpoint") & F.col("span.kind").isin(NAMED))
    return weak.join(
        partners, (F.col("row") == F.col("of")) & (F.col("cell") == F.col("near")) & (apart.between(0, scope) | ((apart < 0) & inside))
        & F.array_contains(wanted[F.col("span.role")], F.col("other.role")), "left_semi",
    ).groupBy("row").agg(F.collect_set("span").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """For every row doc_id, ``strong`` spans and ``linked`` weak ones, each sorted by start.

    Spans have start, end (exclusive, in code points), kind and role. Null texts
    count as empty; repeated rows are kept row for row; other columns are ignored.
    """
    text = plain_text()
    arrays = [F.concat(*(_spans(text, rank, *rule) for rank, rule in rules)) for rules in (
        list(enumerate(STRONG)), list(enumerate(WEAK, len(STRONG))))]
    found = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.array_sort(arrays[0]).alias("strong"),
        arrays[1].alias("weak")), "spans")
    linked = link_parts(found)
    return found.join(linked, "row", "left").select(
        "doc_id", "strong", F.coalesce(F.array_sort("linked"), F.array().cast(f"array<{SPAN}>")).alias("linked"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of the secrets of every document."""
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *(count(rule[0]).alias(f"n_{rule[0]}") for rule in STRONG),
        F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("strong", "linked"))).alias("spans"))
