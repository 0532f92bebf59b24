"""Find credentials in documents, with DataFrame functions only.

Three kinds follow fixed patterns: values assigned to password-like names, cloud access
keys, and long hexadecimal runs.  A fourth kind, ``random``, needs no name beside it: long
tokens that look drawn at random.  Candidates are runs of base64 characters, in the standard
and in the URL-safe alphabet.  Each candidate's encoding is inferred from its characters, and
three tests ask whether it could be random text in that encoding:

* chi-squared: are all symbols of the alphabet about equally frequent?
* runs: does the token switch between the halves of the alphabet as often as chance does?
* serial correlation: does a symbol tell anything about the next one?

Words, paths and identifiers fail.  How many tokens are called non-random is controlled by
false discovery rate in bands of similar length, because short tokens carry little evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfan.llm.repeats import NO_ID, keyed
from logfan.sources.work import checkpoint_frame

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)

#: Kind, pattern, and the group whose text is the secret.
PATTERNS = (
    (ASSIGN, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    (ACCESS, r"AKIA[A-Z0-9]{14,}", 0),
    (HEX, r"[0-9a-f]{16,}", 0),
    (RANDOM, r"[A-Za-z0-9+/]{20,}", 0),
    (RANDOM, r"[A-Za-z0-9_-]{20,}", 0),
)
MIN_ASSIGNED = 12

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters from common to rare.  To random text any order is alike, but words then stay in the
#: first half, which the tests for runs and serial correlation notice even in short tokens.
_BY_USE = "eanirtsoludcmpghvbfqykwzxj"
#: Encodings from the narrowest to the widest; a token has the first that holds all its characters.
ALPHABETS = (
    ("^[0-9]+$", _DIGITS),
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[a-z]+$", _BY_USE),
    ("^[A-Z]+$", _BY_USE.upper()),
    ("^[A-Z2-7]+$", _UPPER + "234567"),
    ("^[0-9a-z]+$", _DIGITS + _LOWER),
    ("^[0-9A-Z]+$", _DIGITS + _UPPER),
    ("^[A-Za-z]+$", _BY_USE + _BY_USE.upper()),
    ("[_-]", _UPPER + _LOWER + _DIGITS + "-_"),
    ("", _UPPER + _LOWER + _DIGITS + "+/"),
)
_P_BINS = 400


def _matches(text: Column, scan: int) -> Column:
    """All matches of a pattern, each with the length of the text since the match before it."""
    kind, pattern, group = PATTERNS[scan]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    found = F.transform(
        zipped,
        lambda part, k: F.struct(
            F.lit(scan).alias("scan"),
            F.lit(KINDS.index(kind)).alias("kind"),
            k.alias("k"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("size"),
            part["value"].alias("value"),
        ),
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(found, lambda part: part["size"].isNotNull()))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def randomness(tokens: DataFrame) -> DataFrame:
    """Adds ``p``, how well each ``value`` agrees with random text in its encoding (1: well, 0: not at all)."""
    alphabet = F.coalesce(*(F.when(F.col("value").rlike(p), F.lit(a)) if p else F.lit(a) for p, a in ALPHABETS))
    symbols = F.expr("transform(sequence(1, length(value)), i -> instr(alphabet, substr(value, i, 1)) - 1)")
    squares = F.expr(
        "aggregate(sequence(1, length(alphabet)), 0D, (s, i) -> "
        "s + pow(length(value) - length(replace(value, substr(alphabet, i, 1), '')), 2))"
    )
    n, k = F.length("value").cast("double"), F.length("alphabet").cast("double")
    tested = tokens.withColumn("alphabet", alphabet).withColumn("symbols", symbols).withColumn("squares", squares)
    df = k - 1
    chi = F.pow((F.col("squares") * k / n - n) / df, F.lit(1 / 3))
    uniform = _upper_tail((chi - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))
    sums = F.expr(
        "aggregate(zip_with(slice(symbols, 1, size(symbols) - 1), slice(symbols, 2, size(symbols) - 1), "
        "(a, b) -> struct(double(a) as a, double(b) as b)), "
        "struct(0D as turns, 0D as products), (s, x) -> struct("
        "s.turns + if((x.a * 2 < length(alphabet)) != (x.b * 2 < length(alphabet)), 1D, 0D) as turns, "
        "s.products + (x.a - (length(alphabet) - 1) / 2D) * (x.b - (length(alphabet) - 1) / 2D) as products))"
    )
    tested = tested.withColumn("sums", sums)
    runs = 2 * _upper_tail(F.abs(F.col("sums.turns") - (n - 1) / 2) / (F.sqrt(n - 1) / 2))
    serial = 2 * _upper_tail(F.abs(F.col("sums.products")) / (F.sqrt(n - 1) * (k * k - 1) / 12))
    p = F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))
    return tested.withColumn("p", p).drop("alphabet", "symbols", "squares", "sums")


def _random_tokens(tokens: DataFrame, false_discovery: float) -> DataFrame:
    """Tokens that the tests do not call non-random at the given false discovery rate."""
    tested = randomness(tokens).withColumn("band", F.floor(F.log2(F.length("value")) * 2))
    tested = checkpoint_frame(
        tested.withColumn("bin", F.least(F.lit(_P_BINS), F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-300))))).cast("int"))
    )
    counts = tested.groupBy("band", "bin").count()  # a few hundred rows for each band
    upto = Window.partitionBy("band").orderBy(F.desc("bin"))
    total = F.sum("count").over(Window.partitionBy("band"))
    ranked = counts.withColumn("rank", F.sum("count").over(upto)).withColumn("all", total)
    rejected = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / 10) <= F.col("rank") / F.col("all") * false_discovery)
    limits = rejected.groupBy("band").agg(F.min("bin").alias("limit"))
    return tested.join(F.broadcast(limits), "band", "left").where("limit IS NULL OR bin < limit")


def _merged(tokens: DataFrame) -> DataFrame:
    """The spans of tokens, with those of a document that overlap as one."""
    order = Window.partitionBy("doc", "tag").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = tokens.withColumn("apart", F.when(F.col("start") < reached, 0).otherwise(1))
    parts = apart.withColumn("part", F.sum("apart").over(order)).groupBy("doc", "tag", "kind", "part")
    return parts.agg(F.min("start").alias("start"), F.max("end").alias("end"))


def find_secrets(documents: DataFrame, false_discovery: float = 0.05) -> DataFrame:
    """All secrets of each document as ``doc_id, spans``, one row per input row.

    Needs the columns ``doc_id`` and ``text`` and ignores others.  ``spans`` is an array of
    ``start, kind, end`` in code points, end exclusive, ordered by start and then kind (a
    position in ``KINDS``); a random token may lie inside another kind's span, and random
    tokens that overlap give one span.  A null or empty text has no spans; rows equal in id and text give one row each, with equal spans.
    """
    texts = keyed(documents).withColumn("text", F.coalesce("text", F.lit("")))
    found = F.flatten(F.filter(F.array(*(_matches(F.col("text"), k) for k in range(len(PATTERNS)))), lambda part: part.isNotNull()))
    before = Window.partitionBy("doc", "tag", "scan").orderBy("k")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    matches = (
        texts.select("doc", "tag", F.inline(found))
        .distinct()
        .select("doc", "tag", "kind", "value", (end - F.col("size")).alias("start"), end.alias("end"))
        .where((F.col("kind") != KINDS.index(ASSIGN)) | (F.length("value") >= MIN_ASSIGNED))
    )
    matches = checkpoint_frame(matches)
    is_random = F.col("kind") == KINDS.index(RANDOM)
    tokens = _merged(_random_tokens(matches.where(is_random).distinct(), false_discovery))
    span = ("doc", "tag", "start", "kind", "end")
    spans = (
        matches.where(~is_random).select(*span).unionByName(tokens.select(*span))
        .groupBy("doc", "tag")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    )
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (
        texts.select("doc", "tag")
        .join(spans, ["doc", "tag"], "left")
        .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), F.coalesce("spans", empty).alias("spans"))
    )
