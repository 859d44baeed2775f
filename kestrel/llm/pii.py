"""Find and redact personal data and secrets with SQL functions and boosted trees.

Patterns propose spans. Valid ones of the four base kinds are always kept, as are secrets
behind a word such as "password" and valid bank account numbers. Looser patterns propose
further spans, which may overlap; boosted trees score them by their form and context, and
those above a calibrated threshold are kept too. The trees learn from the corpus itself:

* An address or number that covers a valid base span is an example, seen without the '@' or
  '+' that gave it away, so that the same data in other forms looks alike. Any other one is a
  counter-example, unless its surroundings hint at personal data.
* A code that some text calls a password, token or key is an example of a secret, seen
  without that word. Words of letters alone, and codes called an id or version, are not.

The trees become one column expression, so texts are never shuffled. Matches are worked
through in blocks, so that the time grows with the text, however many it holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
SECRET = "password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key"
#: Quantifiers are possessive where nothing may be given back, so long runs cost linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Further kinds that are always kept. A secret's value has a digit.
SURE = {
    "secret": rf"(?i)(?<![a-z])(?:{SECRET})[\x22\x27]? ?[=:] ?[\x22\x27]?(?=[^\s\x22\x27,;0-9]*+[0-9])[^\s\x22\x27,;]{{6,}}+",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
#: Loose forms: spelled-out or incomplete addresses, longer runs of grouped digits, long words.
LOOSE = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[\[(]at[\])] ?)[A-Za-z0-9][A-Za-z0-9.-]*+",
    "number": r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
    "code": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{16,}+",
}
NEEDED = {
    "email": "@",
    "phone": "[+]",
    "address": r"@|[\[(]at[\])]",
    "secret": r"[=:][\x20\x22\x27]{0,3}[^\s\x22\x27,;]{6}",
    "iban": "[A-Z]{2}[0-9]{2}",
    "code": "(?<![A-Za-z0-9_])[A-Za-z0-9_]{16}",
}
TREES, DEPTH = 10, 3
PRECISION = 0.95
CONTEXT = 24
BLOCK = 256
#: Words before a span that hint at personal data, and those that hint at a code.
PERSONAL = "tel|phone|call|fax|mail|contact|card|visa|pay|iban|account"
CODE = "token|key|hash|version|licen|id"
HARMLESS = "hash|sha|md5|commit|version|build|rev|uuid|id"
SPELLED_AT = r" ?[\[(]at[\])] ?"


def _scan(items: str, kind: str, start: str, following: str, out: str) -> str:
    """SQL that goes through an array with a running value and makes an array of ``kind``.

    ``following`` and ``out`` are expressions of the item ``v`` and the running value ``t.at``.
    Appending to a long array copies it, so results are put together in blocks.
    """
    return f"""transform(array({items}), x -> aggregate(sequence(0, int(size(x) div {BLOCK})),
        struct({start} as at, cast(array() as array<array<{kind}>>) as parts),
        (s, b) -> aggregate(slice(x, b * {BLOCK} + 1, {BLOCK}), struct(s.at as at, cast(array() as array<{kind}>) as out),
            (t, v) -> struct({following} as at, array_append(t.out, {out}) as out),
            t -> struct(t.at as at, array_append(s.parts, t.out) as parts)),
        s -> flatten(s.parts)))[0]"""


def _matches(text: str, kind: str, pattern: str, valid: str = "true") -> str:
    """SQL for an array of SPAN structs, one for each valid match of a pattern, in order.

    Splitting a text at the pattern gives the pieces between its matches, whose lengths
    give the offsets in code points. Texts without the characters it needs aren't searched.
    """
    rank, regex = RANKS.index(kind), "r'" + pattern + "'"
    needed = f"{text} rlike r'{NEEDED.get(kind, '[0-9]')}'"
    pieces = f"""transform(array(struct(split({text}, {regex}, -1) as between, regexp_extract_all({text}, {regex}, 0) as found)),
        y -> transform(y.found, (v, i) -> struct(v as value, y.between[i] as before, y.between[i + 1] as after)))[0]"""
    start = "t.at + length(v.before)"
    span = f"""struct({start} as start, {rank} as rank, {start} + length(v.value) as end, '{kind}' as kind, v.value as value,
        lower(right(v.before, {CONTEXT})) as before, left(v.after, 2) as after, false as near)"""
    found = _scan(pieces, SPAN, "0", f"{start} + length(v.value)", span)
    return f"filter(if({needed}, {found}, array()), m -> {valid})"


RANKS = [*KINDS, *SURE, *LOOSE]
SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string, before: string, after: string, near: boolean>"
DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: A bank account number with its first four signs last is 1 modulo 97, letters being 10 to 35.
MOVED = "concat(substring(replace(m.value, ' ', ''), 5), left(m.value, 4))"
VALID = {
    "email": "true",
    "ip": f"m.value rlike r'^{BYTE}\\.{BYTE}\\.{BYTE}\\.{BYTE}$'",
    "card": f"luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) between 9 and 15",
    "secret": "true",
    "iban": f"""length({MOVED}) between 15 and 34 and aggregate(split({MOVED}, ''), 0, (r, c) -> int(
        if(c between '0' and '9', r * 10 + ascii(c) - 48, r * 100 + ascii(c) - 55) % 97)) = 1""",
}
#: A span's text with a spelled-out "at" as a sign, so that both ways to write an address look alike.
PLAIN = f"regexp_replace(m.value, r'{SPELLED_AT}', '@')"
#: A code given as the value of a secret, and one with both letters and digits.
CALLED_SECRET = rf"m.before rlike r'(?:{SECRET})[\x22\x27]? ?[=:] ?[\x22\x27]?$'"
MIXED = "m.value rlike '[0-9]' and m.value rlike '[A-Za-z]'"


class Group(NamedTuple):
    """Loose kinds that one set of trees judges, all in SQL on a span ``m``."""

    kinds: tuple[str, ...]
    example: str
    #: Spans that are neither examples nor counter-examples.
    unclear: str
    features: tuple[str, ...]


GROUPS = (
    Group(
        ("address", "number"),
        "m.near",
        f"m.before rlike '{PERSONAL}' or m.value rlike r'{SPELLED_AT}'",
        # None of them tells whether there is an '@' or a '+', nor whether PERSONAL words are near.
        (
            f"length({PLAIN})",
            f"length({DIGITS})",
            f"length(regexp_replace({PLAIN}, '[^A-Za-z]', ''))",
            f"length(regexp_replace({PLAIN}, '[^ -]', ''))",
            f"length(regexp_replace({PLAIN}, '[^.]', ''))",
            f"length(regexp_replace({PLAIN}, '[^()]', ''))",
            "int(right(m.before, 1) rlike '[a-z0-9]')",
            "int(left(m.after, 1) rlike '[A-Za-z0-9]')",
            f"int(m.before rlike '{CODE}')",
        ),
    ),
    Group(
        ("code",),
        f"{CALLED_SECRET} and {MIXED}",
        f"{MIXED} and not m.before rlike '(?:{HARMLESS})[^a-z]*$'",
        (
            f"length({DIGITS}) / length(m.value)",
            "length(regexp_replace(m.value, '[0-9]+|[^0-9]+', '-'))",
            "length(regexp_replace(m.value, '[^_]', ''))",
            f"int(m.before rlike '(?:{HARMLESS})[^a-z]*$')",
        ),
    ),
)


def with_candidates(docs: DataFrame, kinds: Sequence[str] = tuple(LOOSE), marked: bool = True) -> DataFrame:
    """(row, text, base, sure, loose) of each document: all its columns, and arrays of SPAN in order.

    ``base`` and ``sure`` hold valid spans, ``loose`` the other proposals of the given kinds;
    with ``marked``, ``near`` tells which of these touch a base span.
    """
    docs = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = {
        "base": [_matches("text", kind, PATTERNS[kind], VALID[kind]) for kind in KINDS],
        "sure": [_matches("text", kind, pattern, VALID[kind]) for kind, pattern in SURE.items()],
        "loose": [_matches("text", kind, LOOSE[kind]) for kind in kinds],
    }
    docs = docs.select("row", "text", *(F.expr(f"array_sort(concat({', '.join(s)}))").alias(n) for n, s in found.items()))
    if not marked:
        return docs
    known = f"v.rank < {len(KINDS)}"
    mark = "struct(v.start, v.rank, v.end, v.kind, v.value, v.before, v.after, v.near or {} as near)"
    # A span touches a base span that began before it, or one that begins before its end.
    onward = _scan("array_sort(concat(base, loose))", SPAN, "0", f"if({known}, greatest(t.at, v.end), t.at)", mark.format("t.at > v.start"))
    back = _scan(f"reverse({onward})", SPAN, "2147483647", f"if({known}, least(t.at, v.start), t.at)", mark.format("t.at < v.end"))
    near = f"if(size(base) = 0 or size(loose) = 0, loose, filter({back}, m -> m.rank >= {len(KINDS)}))"
    return docs.withColumn("loose", F.expr(near))


def _tree(node, names: tuple[str, ...]) -> str:
    """SQL of a fitted regression tree."""
    if node.numDescendants() == 0:
        return repr(float(node.prediction())) + "D"
    split = node.split()
    left, right = _tree(node.leftChild(), names), _tree(node.rightChild(), names)
    return f"if({names[split.featureIndex()]} <= {float(split.threshold())!r}D, {left}, {right})"


def score_sql(model: GBTClassificationModel, features: tuple[str, ...]) -> str:
    """SQL of the model's margin for a span ``m``; its probability is 1 / (1 + exp(-2 margin))."""
    trees = (f"{weight!r}D * {_tree(tree._java_obj.rootNode(), features)}" for tree, weight in zip(model.trees, model.treeWeights))
    return " + ".join(trees)


def fit_scorer(docs: DataFrame, group: Group, precision: float = PRECISION) -> str | None:
    """Learn which loose spans of a group to keep: an SQL condition on a span ``m``, or None.

    All such spans of the corpus are used. A phone number is an example twice, with and
    without its country code. A fifth of the spans is held out, by hash, to find the
    lowest score from which on ``precision`` of the spans are examples. None means that
    there are too few spans of either class, or that no score is good enough.
    """
    spark = docs.sparkSession
    candidates = with_candidates(docs.select("text"), group.kinds, marked="m.near" in group.example)
    kinds = ", ".join(f"'{kind}'" for kind in group.kinds)
    # An outer explode, as filters on the array's size would search the texts twice.
    rows = candidates.select(F.explode_outer("loose").alias("m")).where(f"m.kind in ({kinds})")
    rows = rows.select("m", F.expr(f"double({group.example})").alias("label"))
    rows = rows.where(f"label = 1 or not ({group.unclear})")
    local = F.col("m").withField("value", F.regexp_replace("m.value", "^[0-9]{1,3}[ .-]+", ""))
    forms = F.when(F.expr("label = 1 and right(m.before, 1) = '+'"), F.array("m", local)).otherwise(F.array("m"))
    rows = rows.select(F.explode(forms).alias("m"), "label")
    rows = rows.withColumn("draw", F.xxhash64("m"))
    names = [f"f{i}" for i in range(len(group.features))]
    rows = rows.select("label", "draw", *(F.expr(f"double({f})").alias(n) for f, n in zip(group.features, names)))
    folder = run_folder(spark, "pii")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    train = rows.where("pmod(draw, 5) != 0")
    if train.groupBy("label").count().where("count >= 20").count() < 2:
        return None
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(train)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(vectors.select("features", "label"))
    score = F.expr(f"round({score_sql(model, tuple(names))}, 1)").alias("score")
    held = rows.where("pmod(draw, 5) = 0").select("label", score)
    kept = right = 0
    least = None
    # Scores are rounded to tenths, so there are few groups.
    for row in held.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect():
        kept, right = kept + row["all"], right + row["right"]
        if right >= precision * kept:
            least = row["score"]
    return None if least is None else f"m.kind in ({kinds}) and round({score_sql(model, group.features)}, 1) >= {least}D"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(row, base, spans): all columns of each document, and the personal data in its text.

    ``base`` and ``spans`` are arrays of (start, rank, end, kind) in order, with offsets in
    code points and end exclusive. ``base`` holds the valid emails, addresses, cards and phone
    numbers; ``spans`` adds secrets, bank accounts, and the loose spans that the trees select,
    if they touch no base span. A null or empty text has none. Repeated rows are treated
    alike; an empty table stays empty.
    """
    candidates = with_candidates(docs)
    scorers = [fit_scorer(docs, group) for group in GROUPS]
    kept = " or ".join(f"({keep})" for keep in scorers if keep) or "false"
    added = f"filter(loose, m -> not m.near and not ({CALLED_SECRET}) and ({kept}))"
    slim = "transform({}, m -> struct(m.start, m.rank, m.end, m.kind))"
    spans = f"array_sort(concat({', '.join(slim.format(s) for s in ('base', 'sure', added))}))"
    return candidates.select("row", F.expr(slim.format("base")).alias("base"), F.expr(spans).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.expr(f"transform({spans}, m -> concat_ws(':', m.kind, m.start, m.end))"), ",")


def list_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of the base spans, all spans and their number."""
    counts = [F.expr(f"size(filter(base, m -> m.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS]
    found = find_personal_data(docs.select("doc_id", "text"))
    digest = F.sha2(_listed("base"), 256).alias("base_sha256")
    return found.select("row.doc_id", *counts, digest, _listed("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def list_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return list_personal_data(table(spark, data_dir, "documents"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every found span in ``text`` by its kind, such as ``[EMAIL]``.

    Where spans overlap, the first one is written and the others' text is left out. Columns
    stay as they are, but for ``n_chars``, which follows the new text where it exists.
    """
    found = find_personal_data(docs).select("row", "spans", F.col("row.text").alias("text"))
    # The text between two spans is written with the second; ``at`` is the furthest end so far.
    # It is cut from the part of the text that a block of spans covers: finding a place in a
    # string takes time in proportion to what lies before it.
    reach = "array_max(transform({}, m -> m.end))"
    parts = f"""aggregate(sequence(0, int(size(spans) div {BLOCK})), struct(0 as at, cast(array() as array<string>) as parts),
        (s, b) -> transform(array(slice(spans, b * {BLOCK} + 1, {BLOCK})), x ->
            transform(array(substring(text, s.at + 1, {reach.format('x')} - s.at)), near ->
                aggregate(x, struct(s.at as at, cast(array() as array<string>) as out),
                    (t, v) -> struct(greatest(t.at, v.end) as at, array_append(t.out, if(v.start < t.at, '', concat(
                        substring(near, t.at - s.at + 1, v.start - t.at), '[', upper(v.kind), ']'))) as out),
                    t -> struct(t.at as at, array_append(s.parts, array_join(t.out, '')) as parts)))[0])[0],
        s -> array_join(s.parts, ''))"""
    hidden = F.size("spans") > 0
    text = F.when(hidden, F.expr(f"concat({parts}, substring(text, {reach.format('spans')} + 1))")).otherwise(F.col("text"))
    found = found.select("row", hidden.alias("hidden"), text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("hidden"), F.length("text")).otherwise(F.col("row.n_chars"))
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
