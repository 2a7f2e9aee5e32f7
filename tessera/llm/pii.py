r"""Personal data: fixed patterns, plus candidates chosen by boosted trees.

Four kinds follow fixed rules and always count: e-mail and IP addresses, card
numbers and international phone numbers. Beside them, generators propose spans
generously: disguised addresses, local phone numbers, keys, bank accounts and
identity numbers. Gradient-boosted trees judge each candidate by its format and
the words before it, and a threshold per kind, set on labelled examples, decides.

Training and scoring use DataFrame functions only: the trained trees become
plain SQL conditions. Offsets count code points, with the end exclusive.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.private_examples import EXAMPLES
from tessera.llm.spans import rest_joined, walk

# Possessive forms of the plain patterns, which match the same stretches without
# trying a long run again from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "hidden_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
                    r"(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]{1,63}){1,8}",
    "local_phone": r"(?<![0-9.+-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])",
    "key": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = [*PATTERNS, *GENERATORS]
# Words before a candidate that speak for it, by generator.
CONTEXT = {
    "hidden_email": r"(?i)(mail|write|address|reach|contact)",
    "local_phone": r"(?i)(phone|call|tel|mobile|fax|dial)",
    "key": r"(?i)(token|key|secret|passw|pwd|credential)",
    "account": r"(?i)(iban|account|bank|pay)",
    "identity": r"(?i)(ssn|social|identity|security)",
}
CONTEXT_CHARS = 24
TREES, DEPTH = 8, 3

SPAN = "struct<kind:int,start:int,end:int>"


class PrivacyModel(NamedTuple):
    """Trees as nested (feature, threshold, left, right) or leaf values, their
    weights, and the least margin by kind."""
    trees: list
    weights: list[float]
    least: dict[int, float]


def _matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as an array of (start, end, value)."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(at: Column, match: Column) -> tuple[Column, Column]:
        start = at + match["gap"]
        end = start + F.length(match["value"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value")))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(
        gap.alias("gap"), value.alias("value")))
    return walk(pairs, add, "array<struct<start:int,end:int,value:string>>")["out"]


def _holds(kind: str, match: Column) -> Column:
    """The rule that a match of a fixed pattern must also meet."""
    value = match["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"),
                                                   m["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """Spans (kind, start, end) of the fixed patterns, by kind, then start."""
    none = F.array().cast(f"array<{SPAN}>")
    hints = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
             "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][\x20-]?[0-9]")}
    return F.concat(*(F.when(hints[kind], _spans(kind, F.filter(
        _matches(text, pattern), partial(_holds, kind)))).otherwise(none) for kind, pattern in PATTERNS.items()))


def _candidates(text: Column) -> Column:
    """Proposed spans with their value and features."""
    def described(kind: str, m: Column) -> Column:
        value = m["value"]
        size = F.length(value)
        before = F.substring(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                             F.least(m["start"], F.lit(CONTEXT_CHARS)))

        def share(others: str) -> Column:
            return F.length(F.regexp_replace(value, others, "")) / size

        features = F.array(
            F.lit(float(KINDS.index(kind))), size.cast("double"), share("[^0-9]"), share("[^A-Z]"), share("[0-9A-Za-z]"),
            before.rlike(CONTEXT[kind]).cast("double"), before.rlike(r"[=:][\x20\"']*$").cast("double"),
            value.rlike("^[0-9a-f]+$").cast("double"))
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                        value.alias("value"), features.alias("features"))

    return F.concat(*(F.transform(_matches(text, pattern), partial(described, kind))
                      for kind, pattern in GENERATORS.items()))


def _tree(node) -> tuple | float:
    """A trained tree's nodes as plain values."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def _margin(trees: list, weights: list[float], features: Column) -> Column:
    def value(tree: tuple | float) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        feature, threshold, left, right = tree
        return F.when(F.get(features, F.lit(feature)) <= threshold, value(left)).otherwise(value(right))

    total = F.lit(0.0)
    for tree, weight in zip(trees, weights):
        total = total + value(tree) * weight
    return total


def fit(spark: SparkSession, examples: list[tuple[str, list[str]]] = EXAMPLES) -> PrivacyModel:
    """Train the trees on labelled examples and set each kind's threshold halfway
    between its best harmless and its weakest private candidate above that."""
    rows = spark.createDataFrame(examples, "text string, private array<string>")
    seen = (rows.select("private", F.explode(_candidates(F.col("text"))).alias("c"))
            .select("c.kind", "c.features", F.array_contains("private", F.col("c.value")).cast("double").alias("label")))
    trained = GBTClassifier(featuresCol="vector", maxIter=TREES, maxDepth=DEPTH, stepSize=0.5, seed=7).fit(
        seen.withColumn("vector", array_to_vector("features")).coalesce(1))
    trees = [_tree(t._java_obj.rootNode()) for t in trained.trees]
    weights = list(trained.treeWeights)
    judged = seen.select("kind", "label", _margin(trees, weights, F.col("features")).alias("margin"))
    worst = judged.groupBy("kind").agg(F.max(F.when(F.col("label") == 0, F.col("margin"))).alias("harmless"))
    least = (judged.join(worst, "kind").where("label = 1 and (harmless is null or margin > harmless)")
             .groupBy("kind").agg(((F.coalesce(F.max("harmless"), F.lit(-1.0)) + F.min("margin")) / 2).alias("least")))
    return PrivacyModel(trees, weights, {r["kind"]: r["least"] for r in least.collect()})


def find_spans(model: PrivacyModel, text: Column) -> tuple[Column, Column]:
    """The fixed spans, and all spans: those and the chosen candidates that
    touch none of them. Both sorted by kind, then start; null texts have none."""
    text = F.coalesce(text, F.lit(""))
    base = base_spans(text)
    least = F.create_map(*(F.lit(x) for pair in model.least.items() for x in pair))

    def added(fixed: Column) -> Column:
        chosen = F.filter(_candidates(text), lambda c: (
            _margin(model.trees, model.weights, c["features"]) > F.coalesce(least[c["kind"]], F.lit(float("inf"))))
            & ~F.exists(fixed, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
        spans = F.transform(chosen, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
        return F.when(text.rlike(r"[0-9]|[(\[]at[)\]]"), spans).otherwise(F.array().cast(f"array<{SPAN}>"))

    return base, added


def mark(docs: DataFrame, model: PrivacyModel, text: str = "text", base: str = "base", spans: str = "spans") -> DataFrame:
    """``docs`` with two arrays of (kind, start, end): see ``find_spans``."""
    fixed, added = find_spans(model, F.col(text))
    return docs.withColumn(base, fixed).withColumn(spans, F.concat(F.col(base), added(F.col(base))))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets, such as
    ``[email]``; overlapping spans share the first one's."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(at: Column, span: Column) -> tuple[Column, Column]:
        parts = F.array(F.substring(text, at + 1, span["start"] - at), F.get(names, span["kind"]))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, parts).otherwise(F.array().cast("array<string>"))

    return F.when(F.size(spans) > 0, rest_joined(text, walk(ordered, replace, "array<string>"))).otherwise(text)
