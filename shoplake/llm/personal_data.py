"""Find personal data: e-mail addresses, IP addresses, payment card and phone numbers.

Patterns propose spans, strict ones with a check (of digits, ranges or lengths) and loose ones that also catch
damaged or unusual forms.  Strict spans that pass their check always count.  Boosted trees then judge the
others by their format and their surroundings, learning from the spans that passed.  All spans take part: each half
is judged by the trees that learned from the other half.  A threshold per kind, set on these scores of all spans,
decides which of them are redacted too.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.arrays import once, starts
from shoplake.operators.ordering import with_running
from shoplake.session import shared_dir, table_path

KINDS = ("email", "ip", "card", "phone")
#: Share of verified spans required among those scored at or above a threshold.
PRECISION = 0.95

# Possessive repeats (++) keep the match and rule out backtracking over long runs.  An e-mail address starts
# where its run of characters starts, or where the previous match ended (\G).
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?<![^\s])[^\s@]++ ?(?:@|[\[(]at[\])]) ?[^\s@]++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:[.:] ?[0-9]{1,3}){3}(?![0-9])",
    "phone": r"(?<![0-9+])(?:00|\()?[0-9]{2,4}[ ().-]{1,2}[0-9]{2,4}[ .-][0-9]{3,8}(?![0-9])",
}
_CONTEXT = 12
_FEATURES = ("kind", "chars", "digits", "letters", "groups", "dots", "spread", "lead", "led_by_space", "ended", "cue")


def _matches(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    """All matches of a pattern from left to right, with their positions in characters and their surroundings: up to
    ``_CONTEXT`` characters on either side, not beyond the neighbouring matches."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def spans(gaps: Column, found: Column) -> Column:
        # Gaps and matches alternate, beginning with a gap.
        begins = starts(F.zip_with(gaps, found, lambda g, v: F.char_length(g) + F.coalesce(F.char_length(v), F.lit(0))))

        def span(value: Column, i: Column, begins: Column) -> Column:
            gap, following = F.get(gaps, i), F.get(gaps, i + 1)
            start = F.get(begins, i) + F.char_length(gap)
            before = F.concat(F.coalesce(F.get(found, i - 1), F.lit("")), gap)
            after = F.concat(F.left(following, F.lit(_CONTEXT)), F.coalesce(F.get(found, i + 1), F.lit("")))
            return F.struct(
                F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"),
                (start + F.char_length(value)).alias("stop"), value.alias("value"), F.lit(strict).alias("strict"),
                F.right(before, F.lit(_CONTEXT)).alias("before"), F.left(after, F.lit(_CONTEXT)).alias("after"),
            )

        return once(begins, lambda at: F.transform(found, lambda v, i: span(v, i, at)))

    return once(F.split(text, pattern, -1), lambda gaps: once(values, lambda found: spans(gaps, found)))


def _passes(kind: Column, value: Column) -> Column:
    """The check of a strict span: address parts up to 255, card check digit, number of phone digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.char_length(digits)
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    # Luhn: from the right, every second digit is doubled and its digits are added.
    numbers = F.transform(F.split(F.reverse(F.substring(digits, 1, 19)), ""), lambda d: F.ascii(d) - 48)
    weighed = F.transform(
        numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
    )
    luhn = F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0
    return (
        F.when(kind == 0, True)
        .when(kind == 1, value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == 2, count.between(12, 19) & luhn)
        .otherwise(count.between(9, 15))
    )


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All proposed spans: (id, kind, start, stop, value, verified, before, after), ``stop`` exclusive.

    A span that several patterns propose is one candidate, verified if any of them verifies it."""
    text = F.col("_text")
    digits = text.rlike("[0-9]")
    # A text without the characters that a kind needs is not searched for it.
    present = {"email": text.contains("@") | text.contains("at]") | text.contains("at)"), "phone": digits}
    proposals = [
        F.when(present.get(kind, digits), _matches(text, pattern, kind, patterns is _STRICT))
        for patterns in (_STRICT, _LOOSE)
        for kind, pattern in patterns.items()
    ]
    fields = "kind:int,start:int,stop:int,value:string,strict:boolean,before:string,after:string"
    none = F.array().cast(f"array<struct<{fields}>>")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    spans = rows.withColumn("_span", F.explode(F.concat(*[F.coalesce(p, none) for p in proposals])))
    found = spans.select("id", "_span.*")
    found = found.withColumn("verified", F.col("strict") & _passes(F.col("kind"), F.col("value"))).drop("strict")
    enough = F.char_length(F.regexp_replace("value", "[^0-9]", "")) >= 7
    numbers = F.col("kind").isin(KINDS.index("card"), KINDS.index("phone"))
    return (
        found.filter(F.col("verified") | ~numbers | enough)
        .groupBy("id", "kind", "start", "stop")
        .agg(F.max("verified").alias("verified"), *[F.first(c).alias(c) for c in ("value", "before", "after")])
    )


def _features(spans: DataFrame) -> DataFrame:
    """Format and context of each span as one vector; whether it passed its check is not among them."""
    value = F.col("value")

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)).cast("double")

    measured = {
        "chars": F.least(F.char_length(value), F.lit(100)).cast("double"),
        "digits": count("[0-9]"),
        "letters": count("[A-Za-z]"),
        "groups": count("[0-9]++"),
        "dots": count(r"\."),
        "spread": F.size(F.array_distinct(F.split(F.regexp_replace(value, "[^0-9]", ""), ""))).cast("double"),
        "lead": F.ascii(value).cast("double"),
        "led_by_space": F.col("before").rlike(r"(?:^|\s)$").cast("double"),
        "ended": F.col("after").rlike(r"^(?:$|[\s.,;:!?)])").cast("double"),
        "cue": F.col("before").rlike(r"(?i)(?:mail|tel|phone|call|card|ip)\W*$").cast("double"),
    }
    columns = [F.col("kind").cast("double").alias("_kind"), *[c.alias(f"_{name}") for name, c in measured.items()]]
    vectors = VectorAssembler(inputCols=[f"_{name}" for name in _FEATURES], outputCol="features")
    return vectors.transform(spans.select("*", *columns)).drop(*[f"_{name}" for name in _FEATURES])


def _scored(model: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    scored = model.transform(spans).withColumn("score", vector_to_array("probability")[1])
    return scored.drop("rawPrediction", "probability", "prediction")


def select_spans(candidates: DataFrame, precision: float = PRECISION) -> DataFrame:
    """The verified candidates, and those that look like them: (id, kind, start, stop, verified).

    Candidates are halved by hash.  Trees fitted on each half score the other one, and the thresholds are set on the
    scores of all.  Without both verified and other candidates in each half there is nothing to learn, and only
    verified ones are kept.
    """
    half = F.pmod(F.xxhash64("id", "kind", "start"), F.lit(2))
    ready = _features(candidates).withColumns({"label": F.col("verified").cast("double"), "_half": half}).checkpoint()
    columns = ("id", "kind", "start", "stop", "verified")
    if ready.select("_half", "label").distinct().count() < 4:
        return ready.filter("verified").select(*columns)
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1, maxMemoryInMB=64)
    first, second = ready.filter("_half = 0"), ready.filter("_half = 1")
    scored = _scored(trees.fit(second), first).union(_scored(trees.fit(first), second)).select(*columns, "label", "score")
    # For each kind, the lowest score from which on enough of the candidates are verified.
    counts = scored.groupBy("kind", "score").agg(F.count("*").alias("_n"), F.sum("label").alias("_passed"))
    above = with_running(counts, ["kind"], [F.col("score").desc()], sums={"_n_above": "_n", "_passed_above": "_passed"})
    limits = (
        above.filter(F.col("_passed_above") / F.col("_n_above") >= precision)
        .groupBy("kind")
        .agg(F.min("score").alias("_limit"))
    )
    judged = scored.join(F.broadcast(limits), "kind", "left")  # four rows at most
    return judged.filter(F.col("verified") | (F.col("score") >= F.col("_limit"))).select(*columns)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data per document: (id_col, verified, found).

    Both are lists of (start, kind, stop), ordered by start, then kind (a position in ``KINDS``); ``verified`` holds the
    spans that passed their check, ``found`` also those that the trees selected.  Positions count characters from 0.
    One row per input row, with the spans of its own text; a NULL or empty text has empty lists.  Other columns
    are ignored.
    """
    shared_dir(docs.sparkSession)
    span = F.struct("start", "kind", "stop")
    # The id alone does not tell rows apart where it is NULL or repeated; rows equal in both have equal spans.
    digest = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
        F.struct(F.col(id_col).alias("id"), digest.alias("text")).alias("_row"),
    )
    grouped = (
        select_spans(find_candidates(rows, "_row", "_text"))
        .groupBy("id")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("verified"), span))).alias("verified"),
            F.array_sort(F.collect_set(span)).alias("found"),
        )
    )
    none = F.array().cast("array<struct<start:int,kind:int,stop:int>>")
    return (
        rows.select("_id", F.col("_row").alias("id"))
        .join(grouped, "id", "left")
        .select(
            F.col("_id").alias(id_col), *[F.coalesce(c, none).alias(c) for c in ("verified", "found")]
        )
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span (start, kind, stop) replaced by its kind in brackets.  Of overlapping spans the first
    is replaced, and the rest of a later one."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, item: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, F.greatest(item["start"] - done["at"], F.lit(0)))
        mark = F.when(item["stop"] > done["at"], F.get(names, item["kind"])).otherwise("")
        return F.struct(
            F.greatest(done["at"], item["stop"]).alias("at"), F.concat(done["out"], gap, mark).alias("out")
        )

    return F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts per kind, a digest of the verified spans, and all spans."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        written = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"]))
        return F.array_join(written, ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("verified", lambda s: s["kind"] == kind)).cast("long")

    return personal_data(docs).select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(listed("verified"), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )
