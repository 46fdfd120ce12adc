"""Personal data found in texts: e-mail and IP addresses, card and phone numbers.

Numbers and addresses written in full are found by fixed patterns and checks. Further spans are
only proposed: a phone number without its country code, an address that spells out "at", and
every stretch of a longer row of numbers that could be a card number or an IP address. Boosted
trees judge these, which may overlap, by their format and what stands around them. A threshold
set on examples kept out of training selects what counts, so that a table of numbers stays as it is.

The trees become a column expression. Finding, judging and redacting are then one pass
over the texts without a shuffle, in built-in functions only. Texts are worked on in parts of
about a thousand characters, cut where no span can lie, so the time grows with a text's length.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone"]
# Possessive repeats find the same matches as plain ones here, in linear time. A match can only
# start where a run of its characters does, or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# What else might be personal data, at most once per run of its characters.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]{1,63}+"
    r"(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{1,63}+){1,4}+",
    "phone": r"(?<![0-9A-Za-z.+])\(?[0-9]{2,4}+\)?(?:[ ./-]{1,2}+[0-9]{2,4}+){2,4}+(?![0-9A-Za-z])",
}
# A part of a text: it ends between two words, or at a character that no pattern takes.
PART = r"(?s).{1000}.*?(?:[A-Za-z] (?=[A-Za-z])|[^A-Za-z0-9._%+@()\[\]/\x20-])|.+"
# Rows of numbers that may hold a span, and how many numbers of the row a span takes.
ROWS = {"card": (PATTERNS["card"], [1, 2, 3, 4, 5]), "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){4,}+", [4])}
# Shapes of made-up examples: # stands for a digit, ~ for a name. True is personal data.
# Where text stands around the span, < and > mark the span.
EXAMPLES = [
    ("phone", "(###) 555-####", True), ("phone", "###-555-####", True), ("phone", "### 555 ####", True),
    ("phone", "0## ### ## ##", True), ("phone", "0### ######", True), ("phone", "###.555.####", True),
    ("phone", "20##-##-##", False), ("phone", "##/##/19##", False), ("phone", "## ## ##", False),
    ("phone", "#### #### ####", False), ("phone", "##.##.20##", False), ("phone", "### ### ###", False),
    ("email", "~ (at) ~.com", True), ("email", "~[at]~[dot]org", True), ("email", "~.~ (at) ~ (dot) net", True),
    ("email", "~ @ ~.example.com", True), ("email", "~ [at] ~ [dot] org", True), ("email", "~ (at) ##.##", False), ("email", "~ @ ##.#", False),
    ("email", "##@ ##.##", False), ("email", "~ (at) ~. Then", False),
    ("phone", "<#### #### #### #### ####> ####", False), ("phone", "#### <#### #### ####> ####", False),
    ("phone", "### <### ### ### ### ###> ###", False), ("phone", "## <## ## ## ## ##> ##", False),
    ("phone", "## <### #### ## ###> #####", False), ("phone", "##### <#### ### ##> #", False),
    ("card", "<4### #### #### ####> ## ##", True), ("card", "## <4###############>", True),
    ("card", "<5###-####-####-####> ###", True), ("card", "### <5### #### #### ####>", True),
    ("card", "# <3### ###### #####>", True), ("card", "<6###############> ##", True),
    ("card", "#### <4### #### #### ####> ####", False), ("card", "<5### #### #### ####> #### ####", False),
    ("card", "#### #### <4### #### #### ####>", False), ("card", "#### <#### #### ####> ####", False),
    ("card", "### <### ### ### ###> ###", False), ("card", "## <##### ### ######> #", False),
    ("card", "<######## ######> ########", False), ("card", "############### <4###############> ################", False),
    ("card", "################ <5###############>", False), ("card", "<4###############> ################", False),
    ("card", "##### <# ###### #### ##> ###", False), ("card", "## <############> ###", False),
    ("ip", "###.<10.#.#.#>", True), ("ip", "#.<10.#.#.#>", True), ("ip", "#.<192.168.#.##>", True), ("ip", "<192.168.#.#>.#", True),
    ("ip", "#.<#.#.#.#>", False), ("ip", "<#.#.#.#>.#.#", False), ("ip", "##.<##.##.##.##>.##", False),
    ("ip", "#.#.<#.#.#.###>.#", False), ("ip", "<###.###.###.###>.###", False),
]
PERSONAL_WORDS = ["call me on ", "phone: ", "tel. ", "write to ", "e-mail: ", "contact ", "and then ", "was "]
OTHER_WORDS = ["order ", "version ", "the date ", "total ", "page ", "ratio ", "and then ", "was "]
# Share of chosen held-out examples that must be personal data.
PRECISION = 0.995
# Characters before a span that count as its context.
CONTEXT = 24
CUES = {"email": r"e-?mail|write to|contact|reach", "phone": r"phone|tel|call|mobile|fax|ring|reach"}
# How card numbers are usually written, and addresses of private networks.
USUAL = r"^[3-6][0-9]{12,18}$|^[4-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$|^3[0-9]{3}([ -])[0-9]{6}\2[0-9]{5}$|^(?:10|192\.168)\."
OTHER_CUES = r"order|invoice|version|item|date|price|total|page|room|ratio|score"

_SPAN = "struct<start: int, kind: int, end: int>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _valid(found: Column, kind: str) -> Column:
    return F.filter(found, lambda match: _is_valid(kind, match["value"]))


def _matches(text: Column, pattern: str) -> Column:
    """Every match as ``start, value``: its place follows from the texts between the matches."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.expr("struct(0 AS at, CAST(array() AS array<struct<start: int, value: string>>) AS found)")

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        found = F.concat(state["found"], F.array(F.struct(at.alias("start"), pair["value"].alias("value"))))
        return F.struct((at + F.length(pair["value"])).alias("at"), found.alias("found"))

    gaps = F.slice(between, F.lit(1), F.size(values))
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, start, add, lambda state: state["found"])


def _parts_of_rows(text: Column, kind: str) -> Column:
    """Every valid stretch of whole numbers inside longer rows of numbers, also overlapping ones, as ``start, value``."""
    pattern, widths = ROWS[kind]
    rows = _matches(text, pattern)
    if kind == "card":
        rows = F.filter(rows, lambda row: (F.length(_digits(row["value"])) > 12) & ~_is_valid(kind, row["value"]))

    def stretches(row: Column) -> Column:
        def stretches_of(numbers: Column) -> callable:
            def stretch(first: Column, i: Column) -> Column:
                ends = [F.get(numbers, i + (width - 1)) for width in widths]
                values = [F.substring(row["value"], first["start"] + 1, e["start"] + F.length(e["value"]) - first["start"]) for e in ends]
                return F.transform(F.array(*values), lambda v: F.struct((row["start"] + first["start"]).alias("start"), v.alias("value")))

            return stretch

        # The one-element array lets the numbers be found once for the whole row.
        numbers = F.array(_matches(row["value"], "[0-9]++"))
        return _valid(F.flatten(F.flatten(F.transform(numbers, lambda n: F.transform(n, stretches_of(n))))), kind)

    return F.flatten(F.transform(rows, stretches))


def _as_spans(found: Column, kind: str) -> Column:
    def span(match: Column) -> Column:
        end = match["start"] + F.length(match["value"])
        return F.struct(match["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))

    return F.transform(found, span)


def _certain_spans(text: Column) -> Column:
    return F.array_sort(F.concat(*[_as_spans(_valid(_matches(text, PATTERNS[kind]), kind), kind) for kind in KINDS]))


def features(kind: Column, value: Column, before: Column, after: Column) -> Column:
    """What the trees see of a proposed span: its format, words before it, and numbers beside it."""
    count = [F.regexp_count(value, F.lit(p)) for p in ("[0-9]", "[A-Za-z]", "[ ]", "[.]", "[-/]", r"[(\[]", "[0-9]+")]
    lowered = F.lower(before)
    cue = F.when(kind == KINDS.index("email"), lowered.rlike(CUES["email"])).otherwise(lowered.rlike(CUES["phone"]))
    flags = [cue, lowered.rlike(OTHER_CUES), value.rlike(r"\b(?:19|20)[0-9]{2}\b"), value.rlike("[A-Za-z]{2,6}$"), value.rlike(USUAL)]
    # Numbers beside the span as long as its own are a table's.
    left, right = F.regexp_extract(before, "([0-9]+)[ .-]$", 1), F.regexp_extract(after, "^[ .-]([0-9]+)", 1)
    first, last = F.regexp_extract(value, "^[0-9]+", 0), F.regexp_extract(value, "[0-9]+$", 0)
    beside = [F.length(left), F.length(right), F.abs(F.length(left) - F.length(first)), F.abs(F.length(right) - F.length(last))]
    return F.array(*[c.cast("double") for c in [*count, *flags, *beside, F.length(value), kind]])


def example_spans(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Made-up proposals to learn from: ``id, kind, value, before, after, label``, the same on every run."""

    def drawn(choices: Column, seed: int) -> Column:
        return F.get(choices, F.pmod(F.xxhash64("id", F.lit(seed)), F.size(choices)).cast("int"))

    shapes = F.array(*[
        F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.array(*map(F.lit, re.split("[<>]", shape) if "<" in shape else ["", shape, ""])).alias("pieces"),
            F.lit(float(label)).alias("label"),
        )
        for kind, shape, label in EXAMPLES
    ])
    names = F.array(*[F.lit(n) for n in ["anna", "j.smith", "info", "mueller", "shop", "office", "lee-42", "kim"]])
    rows = spark.range(rows).withColumn("shape", drawn(shapes, 1))

    def filled(piece: int) -> Column:
        def char_of(char: Column, i: Column) -> Column:
            draw = F.xxhash64("id", i + 100 * piece)
            name = F.get(names, F.pmod(draw, F.size(names)).cast("int"))
            return F.when(char == "#", F.pmod(draw, F.lit(10)).cast("string")).when(char == "~", name).otherwise(char)

        return F.array_join(F.transform(F.split(F.get("shape.pieces", F.lit(piece)), ""), char_of), "")

    personal, other = (F.array(*[F.lit(w) for w in words]) for words in (PERSONAL_WORDS, OTHER_WORDS))
    words = F.when(F.col("shape.label") == 1, drawn(personal, 2)).otherwise(drawn(other, 2))
    before = F.right(F.concat(words, filled(0)), F.lit(CONTEXT))
    return rows.select(
        "id", "shape.kind", filled(1).alias("value"), before.alias("before"), F.left(filled(2), F.lit(CONTEXT)).alias("after"), "shape.label"
    )


# A leaf's value, or the number of a feature, its limit, and the trees below and above it.
Tree = float | tuple[int, float, "Tree", "Tree"]


def _parse_tree(lines: list[str]) -> Tree:
    """One tree as Spark prints it; ``lines`` is consumed."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _parse_tree(lines)
    lines.pop(0)  # the Else that belongs to it
    return int(feature), float(limit), below, _parse_tree(lines)


def _tree_value(tree: Tree, seen: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, limit, below, above = tree
    return F.when(F.get(seen, F.lit(feature)) <= limit, _tree_value(below, seen)).otherwise(_tree_value(above, seen))


def margin(trees: list[tuple[float, Tree]], seen: Column) -> Column:
    """The weighted sum of the trees for an array of features."""
    return sum((F.lit(weight) * _tree_value(tree, seen) for weight, tree in trees), F.lit(0.0))


@cache
def judgement(rows: int = 12_000) -> tuple[list[tuple[float, Tree]], list[float]]:
    """The boosted trees with their weights, and for each kind the margin from which spans count.

    Fitted on made-up examples, four fifths of them; a kind's threshold is the lowest margin at which
    the rest reach ``PRECISION``. Kept for the life of the process.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    examples = example_spans(SparkSession.active(), rows)
    examples = examples.withColumn("f", features(*map(F.col, ["kind", "value", "before", "after"])))
    examples = examples.withColumn("features", array_to_vector("f")).coalesce(1)
    held_out = F.col("id") % 5 == 0
    model = GBTClassifier(maxIter=7, maxDepth=5, stepSize=0.3, seed=7, labelCol="label").fit(examples.where(~held_out))
    trees = [_parse_tree(tree.toDebugString.splitlines()[1:]) for tree in model.trees]
    trees = list(zip(model.treeWeights, trees))
    scored = examples.where(held_out).select("kind", margin(trees, F.col("f")).alias("margin"), "label")
    scored = scored.orderBy(F.desc("margin")).collect()
    return trees, [_threshold([(r["margin"], r["label"]) for r in scored if r["kind"] == kind]) for kind in range(len(KINDS))]


def _threshold(scored: list[tuple[float, float]]) -> float:
    """The lowest margin from which ``PRECISION`` of the examples are personal data; they come in falling order."""
    threshold, right = float("inf"), 0.0
    for seen, (value, label) in enumerate(scored, 1):
        right += label
        if right / seen >= PRECISION and (seen == len(scored) or scored[seen][0] < value):
            threshold = value
    return threshold


def is_selected(kind: Column, seen: Column) -> Column:
    """Whether the trees take a proposal of a kind for personal data, given its features."""
    trees, thresholds = judgement()
    return margin(trees, seen) >= F.get(F.array(*map(F.lit, thresholds)), kind)


def _parts(text: Column) -> Column:
    """The text in parts that no span crosses, as ``start, before, text``; ``before`` is the context from the part before."""
    start = F.expr("struct(0 AS at, '' AS before, CAST(array() AS array<struct<start: int, before: string, text: string>>) AS parts)")

    def add(state: Column, part: Column) -> Column:
        one = F.struct(state["at"].alias("start"), state["before"].alias("before"), part.alias("text"))
        at, before = state["at"] + F.length(part), F.right(part, F.lit(CONTEXT))
        return F.struct(at.alias("at"), before.alias("before"), F.concat(state["parts"], F.array(one)).alias("parts"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(PART), F.lit(0)), start, add, lambda state: state["parts"])


def _selected(part: Column, certain: Column) -> Column:
    """The proposed spans of a part that the trees select. Loosely written ones never overlap a certain one."""
    text = part["text"]

    def of_kind(found: Column, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["value"].alias("value")))

    def free(match: Column) -> Column:
        end = match["start"] + F.length(match["value"])
        return ~F.exists(certain, lambda span: (span["start"] < end) & (span["end"] > match["start"]))

    def counts(match: Column) -> Column:
        before = F.right(F.concat(part["before"], F.substring(text, F.lit(1), match["start"])), F.lit(CONTEXT))
        after = F.substring(text, match["start"] + F.length(match["value"]) + 1, F.lit(CONTEXT))
        seen = F.array(features(match["kind"], match["value"], before, after))
        return F.exists(seen, lambda f: is_selected(match["kind"], f))

    loose = [of_kind(F.filter(_matches(text, LOOSE[kind]), free), kind) for kind in LOOSE]
    inner = [of_kind(_parts_of_rows(text, kind), kind) for kind in ROWS]

    def span(match: Column) -> Column:
        end = match["start"] + F.length(match["value"])
        return F.struct(match["start"].alias("start"), match["kind"].alias("kind"), end.alias("end"))

    return F.transform(F.filter(F.concat(*loose, *inner), counts), span)


def judged_parts(text: Column) -> Column:
    """The text in parts, each as ``start, text, certain, spans``; positions count from the part's start.

    ``certain`` are the spans written in full, ``spans`` these and the ones the trees select, in order.
    """
    none = F.expr(f"CAST(array() AS array<{_SPAN}>)")

    def judged(part: Column) -> Column:
        def with_certain(certain: Column) -> Column:
            spans = F.array_sort(F.array_distinct(F.concat(certain, _selected(part, certain))))
            return F.struct(part["start"].alias("start"), part["text"].alias("text"), certain.alias("certain"), spans.alias("spans"))

        without = F.struct(part["start"].alias("start"), part["text"].alias("text"), none.alias("certain"), none.alias("spans"))
        # Few parts hold any; the rest need no pattern at all.
        possible = part["text"].rlike(r"[0-9@]|\(at\)|\[at\]")
        return F.when(possible, F.get(F.transform(F.array(_certain_spans(part["text"])), with_certain), F.lit(0))).otherwise(without)

    return F.transform(_parts(text), judged)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def one(span: Column) -> Column:
        return F.concat_ws(":", F.get(kinds, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))

    return F.array_join(F.transform(spans, one), ",")


def with_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text, certain_spans, spans`` of every row; a null or empty text has none of either.

    Spans are arrays of ``start, kind, end`` in order. Positions count characters, ends are exclusive.
    """
    found = docs.select("doc_id", "text", judged_parts(F.coalesce("text", F.lit(""))).alias("parts"))

    def whole(name: str) -> Column:
        def placed(part: Column) -> Column:
            return F.transform(part[name], lambda s: F.struct(
                (s["start"] + part["start"]).alias("start"), s["kind"].alias("kind"), (s["end"] + part["start"]).alias("end")
            ))

        return F.flatten(F.transform("parts", placed))

    return found.select("doc_id", "text", whole("certain").alias("certain_spans"), whole("spans").alias("spans"))


def without_personal_data(text: Column) -> Column:
    """The text with all its personal data replaced by its kind in brackets; null stays null."""
    parts = F.transform(judged_parts(text), lambda part: redacted(part["text"], part["spans"]))
    return F.array_join(parts, "")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans leave no part behind."""
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], kept, F.get(kinds, span["kind"])))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.coalesce(done, state["done"]).alias("done"))

    def rest(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, rest)).otherwise(text)
