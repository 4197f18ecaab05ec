"""Find secrets in texts: known forms, and random-looking tokens by a battery of tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rarecatch.llm.common import without
from rarecatch.session import read_table

#: Known forms in the order that decides ties: pattern, the group that is measured, its least length.
KNOWN = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20),
    "hex": (r"([0-9a-f]{24,}+)", 1, 24),
}
RANDOM = "random"
KINDS = [*KNOWN, RANDOM]
#: A run of 20 or more key characters.
TOKEN = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+={0,2})"
#: Each encoding's symbols, in the order of the values they stand for.
HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Letters from common to rare in European languages, so that words crowd at the beginning.
LETTERS = "eanistrodulchmpgbfvywkqzxj"
BOTH_CASES = LETTERS + LETTERS.upper()
CELLS = 8
#: Tokens are judged among others of their length: below 32, below 64, and longer. Those without a digit, mostly
#: words, are judged apart, so that they do not set the bar for the others.
LENGTH_CLASSES = (32, 64)
#: P-values are kept as whole steps of -10 * log10(p), up to this many.
STEPS = 300
FALSE_DISCOVERY_RATE = 0.1


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Every leftmost, non-overlapping match: start, end (in code points) and a group's text.

    Each piece runs from the end of the last match to the end of this one, so that adding up
    lengths gives the positions.
    """
    anchored = rf"(?s)\G(.*?)({pattern})"
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(anchored), F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, F.lit(anchored), F.lit(2)).alias("all"),
        F.regexp_extract_all(text, F.lit(anchored), F.lit(2 + group)).alias("part"),
    )
    none = "struct<done:array<struct<start:int,end:int,part:string>>,at:int>"

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["all"])
        one = F.struct(start.alias("start"), end.alias("end"), piece["part"].alias("part"))
        return F.struct(F.array_append(so_far["done"], one).alias("done"), end.alias("at"))

    start = F.from_json(F.lit('{"done":[],"at":0}'), none)
    found = F.aggregate(pieces, start, add, lambda x: x["done"])
    return F.when(text.rlike(pattern), found).otherwise(start["done"])


def _upper_tail(z: Column) -> Column:
    """Close approximation of the normal distribution's upper tail."""
    return 1 / (1 + F.exp(F.least(F.lit(1.5976) * z + F.lit(0.070566) * z * z * z, F.lit(600.0))))


def random_p_value(token: Column) -> Column:
    """How well ``token`` fits random bytes in its encoding, as a p-value.

    The encoding is the narrowest of hexadecimal, base32 and base64 whose symbols cover the
    token; for letters alone it is the letters of one or both cases, common ones first. Three tests
    look at the values of the symbols: chi-squared over eight parts of the alphabet, the number of runs above and below its middle, and the correlation of each
    value with the next. The smallest of the three p-values counts, times three.
    """
    plain = F.translate(F.rtrim(F.translate(token, "=", " ")), "-_", "+/")
    alphabet = (
        F.when(F.lower(plain).rlike("^[0-9a-f]+$"), F.lit(HEX))
        .when(plain.rlike("^([a-z]+|[A-Z]+)$"), F.lit(LETTERS))
        .when(plain.rlike("^[A-Za-z]+$"), F.lit(BOTH_CASES))
        .when(plain.rlike("^[A-Z2-7]+$"), F.lit(BASE32))
        .otherwise(F.lit(BASE64))
    )
    body = F.when(alphabet.isin(HEX, LETTERS), F.lower(plain)).otherwise(plain)
    found = F.struct(alphabet.alias("alphabet"), body.alias("body"))

    def measured(t: Column) -> Column:
        values = F.transform(F.split(t["body"], ""), lambda c: F.instr(t["alphabet"], c) - 1)
        return F.struct(values.alias("v"), F.length(t["alphabet"]).alias("size"), F.length(t["body"]).cast("double").alias("n"))

    def judged(f: Column) -> Column:
        v, k, m = f["v"], f["size"], f["n"]
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
        in_cell = lambda c: F.size(F.filter(v, lambda x: F.floor(x * CELLS / k) == c)).cast("double")
        share = lambda c: (F.ceil((c + 1) * k / CELLS) - F.ceil(c * k / CELLS)) / k
        squares = total(F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda c: in_cell(c) * in_cell(c) / share(c)))
        chi, free = squares / m - m, CELLS - 1
        spread = 2 / (9 * free)
        z_chi = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - spread)) / spread**0.5
        pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("x"), F.slice(v, 2, F.size(v) - 1).alias("y"))
        turns = F.size(F.filter(pairs, lambda p: (p["x"] * 2 >= k) != (p["y"] * 2 >= k))).cast("double")
        z_runs = F.abs(turns - (m - 1) / 2) / F.sqrt((m - 1) / 4)
        middle = (k - 1) / 2
        products = total(F.transform(pairs, lambda p: (p["x"] - middle) * (p["y"] - middle)))
        z_serial = F.abs(products) / (F.sqrt(m - 1) * (k * k - 1) / 12)
        least = F.least(_upper_tail(z_chi), 2 * _upper_tail(z_runs), 2 * _upper_tail(z_serial))
        return F.least(3 * least, F.lit(1.0))

    return F.element_at(F.transform(F.transform(F.array(found), measured), judged), 1)


def _token_class(token: Column, n: Column) -> Column:
    """The token's class of length; tokens without a digit have classes of their own after the others."""
    apart = F.when(token.rlike("[0-9]"), 0).otherwise(len(LENGTH_CLASSES) + 1)
    return sum(((n >= edge).cast("int") for edge in LENGTH_CLASSES), apart)


def _candidates(text: Column) -> Column:
    """Tokens to judge: start, end, class, and steps of the p-value."""
    return F.transform(
        _matches(text, TOKEN, 1),
        lambda t: F.struct(
            t["start"].alias("start"),
            t["end"].alias("end"),
            _token_class(t["part"], t["end"] - t["start"]).alias("sized"),
            F.least(F.floor(-10 * F.log10(random_p_value(t["part"]))), F.lit(STEPS)).cast("int").alias("steps"),
        ),
    )


def fit_limits(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> list[int]:
    """Per class of tokens, the steps from which a token is ordinary text rather than random.

    The null hypothesis is a random token. Dismissing tokens by the Benjamini-Hochberg rule
    within each class bounds the expected share of real keys among those dismissed,
    and keeps the many short tokens from setting the bar for the few long ones. Only counts per
    class and step are gathered, whatever the size of the corpus. A class in which nothing can
    be dismissed gets ``STEPS + 1``.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    counts = docs.select(F.inline(_candidates(whole))).groupBy("sized", "steps").count()
    most_first = W.partitionBy("sized").orderBy(F.desc("steps"))
    ranked = counts.select(
        "sized",
        "steps",
        F.sum("count").over(most_first).alias("rank"),
        F.sum("count").over(W.partitionBy("sized")).alias("all"),
    )
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("steps") / 10) <= F.col("rank") * rate / F.col("all"))
    found = {r["sized"]: r["least"] for r in passed.groupBy("sized").agg(F.min("steps").alias("least")).collect()}
    return [found.get(i, STEPS + 1) for i in range(2 * (len(LENGTH_CLASSES) + 1))]


def find_secrets(text: Column, limits: list[int]) -> Column:
    """All secrets of a text: ``array<struct<start, rank, end>>``, by start and then kind.

    ``rank`` is the kind's place in ``KINDS``; positions count code points, ends are exclusive.
    Known forms always count. A random token counts where no known form overlaps it.
    """
    whole = F.coalesce(text.cast("string"), F.lit(""))

    def known(rank: int, pattern: str, group: int, least: int) -> Column:
        hits = F.filter(_matches(whole, pattern, group), lambda m: F.length(m["part"]) >= least)
        return F.transform(hits, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"]))

    base = F.concat(*[known(i, *rule) for i, rule in enumerate(KNOWN.values())])
    bars = F.array(*[F.lit(x) for x in limits])
    tokens = F.filter(_candidates(whole), lambda t: t["steps"] < F.element_at(bars, t["sized"] + 1))
    random = F.transform(tokens, lambda t: F.struct(t["start"], F.lit(len(KNOWN)).alias("rank"), t["end"]))

    def merged(both: Column) -> Column:
        clear = lambda t: ~F.exists(both["base"], lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
        return F.array_sort(F.concat(both["base"], F.filter(both["random"], clear)))

    return F.element_at(F.transform(F.array(F.struct(base.alias("base"), random.alias("random"))), merged), 1)


def scan_secrets(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``docs`` with a column ``secrets`` as ``find_secrets`` gives it.

    The corpus is read twice: for the false-discovery limits, then for the spans. Null and empty
    texts have no secrets; repeated rows are scanned each; an empty table gives an empty result;
    an existing column ``secrets`` is replaced.
    """
    limits = fit_limits(docs, text, rate)
    return without(docs, "secrets").select("*", find_secrets(F.col(text), limits).alias("secrets"))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret, or run of overlapping secrets, replaced by ``mark``."""
    start = F.from_json(F.lit('{"out":[],"at":0}'), "struct<out:array<string>,at:int>")

    def cut(so_far: Column, s: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        fresh = F.struct(
            F.concat(so_far["out"], F.array(before, F.lit(mark))).alias("out"), s["end"].alias("at")
        )
        longer = F.struct(so_far["out"].alias("out"), F.greatest(so_far["at"], s["end"]).alias("at"))
        return F.when((s["start"] >= so_far["at"]), fresh).otherwise(longer)

    def joined(done: Column) -> Column:
        rest = F.substring(text, done["at"] + 1, F.length(text))
        return F.concat(F.array_join(done["out"], ""), rest)

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, joined)).otherwise(text)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets of every text replaced by a mark; ``n_chars``, if there, follows."""
    clean = scan_secrets(docs, text).withColumn(text, redact(F.col(text), F.col("secrets")))
    if "n_chars" in docs.columns:
        changed = F.length(text).cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.size("secrets") > 0, changed).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def secrets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of known secrets per document, a digest of their spans, and all spans as text."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in KINDS])
    of = lambda i: F.size(F.filter("secrets", lambda s: s["rank"] == i)).cast("long")
    spelt = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *[of(i).alias(f"n_{kind}") for i, kind in enumerate(KNOWN)],
        F.sha2(spelt(F.filter("secrets", lambda s: s["rank"] < len(KNOWN))), 256).alias("base_sha256"),
        spelt(F.col("secrets")).alias("spans"),
    )
