"""Secrets in text: known credential formats, and strings that pass for random.

Everything here is column expressions, so a scan is one pass over the documents with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)
ASSIGN_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 12       # shortest assigned value
ACCESS_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
#: Candidates for the randomness tests: long runs that mix letters and digits.
TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"

#: Alphabets of the encodings told apart, narrowest first, and what only their strings match.
ENCODINGS = (
    ("hex", "0123456789abcdef", "^[0-9a-f]+$"),
    ("HEX", "0123456789ABCDEF", "^[0-9A-F]+$"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "^[A-Z2-7]+$"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz", "^[0-9a-z]+$"),
    ("BASE36", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "^[0-9A-Z]+$"),
    ("base62", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "^[0-9A-Za-z]+$"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "^[0-9A-Za-z+/]+$"),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", "^[0-9A-Za-z_-]+$"),
)
#: Places where a string goes over from capitals, small letters, digits or signs to another of these classes.
CLASS_CHANGE = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^a-zA-Z0-9])(?=[a-zA-Z0-9])"
MATCHES_AT_ONCE = 512   # matches whose places are summed up in one go
BINS_PER_UNIT = 20      # resolution of -ln(p) in which p-values are ranked


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, found) in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda s: s["found"].isNotNull())

    def placed(part: Column, at: Column) -> Column:
        return F.aggregate(
            part, F.struct(at.alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans")),
            lambda acc, s: F.struct(
                (acc["at"] + s["gap"] + F.length(s["found"])).alias("at"),
                F.array_append(acc["spans"], F.struct(
                    (acc["at"] + s["gap"]).alias("start"),
                    (acc["at"] + s["gap"] + F.length(s["found"])).alias("end"), s["found"].alias("found"))).alias("spans")),
            lambda acc: acc["spans"])

    def in_parts(steps: Column) -> Column:
        """Arrays are copied when they grow, so long ones are put together from parts."""
        parts = F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(MATCHES_AT_ONCE)), lambda i: F.slice(steps, i, MATCHES_AT_ONCE))

        def joined(parts: Column) -> Column:
            lengths = F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda acc, s: acc + s["gap"] + F.length(s["found"])))
            starts = F.aggregate(lengths, F.array(F.lit(0)), lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n))
            return F.flatten(F.zip_with(parts, F.slice(starts, 1, F.size(parts)), placed))
        return _let(parts, joined)
    return _let(steps, lambda s: F.when(F.size(s) > MATCHES_AT_ONCE, in_parts(s)).otherwise(placed(s, F.lit(0))))


def _spans(text: Column, pattern: str, trigger: Column | None = None) -> Column:
    """Matches of a pattern, looked for only in texts that hold one."""
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(text.rlike(pattern) if trigger is None else trigger, _matches(text, pattern)).otherwise(none)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _surprise(z: Column) -> Column:
    """-ln P(Z > z) of a standard normal, after Abramowitz and Stegun 26.2.17 (error below 1e-7)."""
    factors = (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)

    def tail(t: Column) -> Column:
        poly = F.lit(0.0)
        for f in factors:
            poly = (poly + f) * t
        return F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * poly
    above = _let(1 / (1 + 0.2316419 * F.abs(z)), tail)
    return _let(above, lambda p: -F.log(F.greatest(F.when(z >= 0, p).otherwise(1 - p), F.lit(1e-300))))


def _class_moments() -> dict[int, tuple[float, float]]:
    """By size of alphabet, the chance that two and that three random symbols are of one class."""
    def chances(symbols: str) -> tuple[float, float]:
        shares = [sum(map(test, symbols)) / len(symbols) for test in (str.isupper, str.islower, str.isdigit, lambda c: not c.isalnum())]
        return sum(p ** 2 for p in shares), sum(p ** 3 for p in shares)
    return {len(symbols): chances(symbols) for _, symbols, _ in ENCODINGS}


def _deviations(token: Column, alphabet: Column) -> Column:
    """Normal deviations of a string from random symbols: unequal use, runs, neighbours' correlation.

    Runs are those of capitals, small letters, digits and signs. Words and numbers put together have
    long ones, so they stand out even where they are too short for the other tests.
    """
    n, k = F.length(token).cast("double"), F.length(alphabet).cast("double")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - (k + 1) / 2)

    def use(codes: Column) -> Column:
        """The cube root of chi-squared over its degrees of freedom is close to normal (Wilson and Hilferty)."""
        counts = F.transform(F.split(alphabet, ""), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
        chi = F.aggregate(counts, F.lit(0.0), lambda acc, c: acc + c * c) * k / n - n
        spread = 2 / (9 * (k - 1))
        return (F.pow(F.greatest(chi, F.lit(0.0)) / (k - 1), 1 / 3) - (1 - spread)) / F.sqrt(spread)

    def runs(codes: Column) -> Column:
        """How far changes of class fall short of their mean for independent symbols, in standard deviations."""
        same, thrice = (F.create_map(*(F.lit(x) for size, m in _class_moments().items() for x in (size, m[i])))[F.length(alphabet)]
                        for i in (0, 1))
        spread = (n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same * same)
        return ((n - 1) * (1 - same) - F.regexp_count(token, F.lit(CLASS_CHANGE))) / F.sqrt(spread)

    def serial(codes: Column) -> Column:
        products = F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
        power = F.aggregate(codes, F.lit(1e-9), lambda acc, x: acc + x * x)
        return F.abs(F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)) / power * F.sqrt(n)
    return _let(codes, lambda c: F.array(use(c), runs(c), serial(c)))


def _tested(token: Column, alphabet: Column) -> Column:
    """Minus the log of the tests' p-values combined after Fisher: large if the string is not random."""
    total = F.aggregate(_deviations(token, alphabet), F.lit(-math.log(2)), lambda acc, z: acc + _surprise(z))
    return _let(F.greatest(total, F.lit(0.0)), lambda half: half - F.log(1 + half + half * half / 2))


def _candidates(text: Column) -> Column:
    """Strings to be tested, as structs (start, end, size, surprise).

    ``size`` is the length class, two to an octave; ``surprise`` is minus the log of the p-value
    under the encoding inferred from the symbols used, and huge if they fit none.
    """
    mixed = F.filter(_spans(text, TOKEN_PATTERN), lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]"))

    def tested(s: Column) -> Column:
        alphabet = F.coalesce(*(F.when(s["found"].rlike(shape), F.lit(symbols)) for _, symbols, shape in ENCODINGS))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"),
                        F.floor(2 * F.log2(F.length(s["found"]))).cast("int").alias("size"),
                        F.coalesce(_let(alphabet, lambda a: _tested(s["found"], a)), F.lit(1e9)).alias("surprise"))
    return F.transform(mixed, tested)


def randomness_limits(texts: DataFrame, text: str, false_share: float) -> dict[int, float]:
    """For each length class, the surprise from which on a string is held to be written, not drawn.

    Two kinds of error are controlled, each for classes of length apart, as short strings give weak tests.

    - Missed secrets, by Benjamini and Hochberg's step-up: among the strings dismissed as written, at most
      ``false_share`` are random ones on average.
    - False alarms: random strings have evenly spread p-values, so their number follows from the strings with p-values
      above one half (after Storey). The limit is lowered until the strings below it are at most ``false_share`` more than
      the random ones expected there, give or take two standard deviations.

    Surprises are ranked in fixed small steps, so only counts are shuffled; there are at most two classes per
    doubling of a string's length.
    """
    tested = texts.select(F.explode(_candidates(F.col(text))).alias("c")).select(
        "c.size", F.floor(F.least(F.col("c.surprise"), F.lit(700.0)) * BINS_PER_UNIT).alias("bin"))
    of_size = Window.partitionBy("size")
    half = math.ceil(math.log(2) * BINS_PER_UNIT)
    ranked = (tested.groupBy("size", "bin").count()
              .withColumn("rank", F.sum("count").over(of_size.orderBy(F.desc("bin"))))
              .withColumn("all", F.sum("count").over(of_size))
              .withColumn("drawn", F.sum(F.when(F.col("bin") < half, F.col("count")).otherwise(0)).over(of_size)
                          / (1 - math.exp(-half / BINS_PER_UNIT))))
    enough = -F.log(F.lit(false_share) * F.col("rank") / F.col("all"))
    ranked = ranked.withColumn("dismissed", F.min(F.when(F.col("bin") / BINS_PER_UNIT >= enough, F.col("bin"))).over(of_size))
    reported, limit = F.col("all") - F.col("rank") + F.col("count"), (F.col("bin") + 1) / BINS_PER_UNIT
    written = reported - F.col("drawn") * (1 - F.exp(-limit))
    kept = (written - 2 * F.sqrt(reported) <= false_share * reported) & (F.col("bin") < F.coalesce("dismissed", F.lit(1 << 30)))
    limits = ranked.groupBy("size").agg(F.coalesce(F.max(F.when(kept, limit)), F.lit(0.0)).alias("limit"))
    return {r["size"]: r["limit"] for r in limits.collect()}


def scan(docs: DataFrame, text: str = "text", false_share: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``, an array of structs (start, end, kind) ordered by start and kind.

    Positions count code points and ends are exclusive. The kinds are ``assign`` (a named
    credential with a value of 12 or more characters), ``access`` (access key ids), ``hex`` (16 or
    more hex digits) and ``random``: strings of 20 or more letters and digits that a battery of
    tests cannot tell from random symbols and that no other span overlaps. A null or empty text
    has no secrets; a column named ``secrets`` is replaced; an empty table stays empty.
    """
    limits = randomness_limits(docs.select(F.col(text).alias("text")), "text", false_share)
    body = F.coalesce(F.col(text), F.lit(""))

    def of_kind(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind")))
    assigned = F.filter(_spans(body, ASSIGN_PATTERN), lambda s: F.length(
        F.regexp_extract(s["found"], ASSIGN_PATTERN, 2)) >= ASSIGN_VALUE)
    known = F.concat(of_kind(assigned, ASSIGN), of_kind(_spans(body, ACCESS_PATTERN), ACCESS),
                     of_kind(_spans(body, HEX_PATTERN), HEX))
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.create_map().cast(
        "map<int,double>")
    drawn = F.filter(_candidates(body), lambda c: c["surprise"] < F.coalesce(limit[c["size"]], F.lit(700.0)))
    names = F.array(*map(F.lit, KINDS))
    return (docs.withColumn("secrets", F.struct(known.alias("known"), of_kind(drawn, RANDOM).alias("drawn")))
            .withColumn("secrets", F.transform(F.array_sort(F.concat("secrets.known", F.filter(
                "secrets.drawn", lambda d: ~F.exists("secrets.known", lambda k: (k["start"] < d["end"]) & (d["start"] < k["end"]))))),
                lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), names[s["kind"]].alias("kind")))))


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping secrets are replaced together."""
    done = F.aggregate(
        secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(
                acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .otherwise(acc["out"]).alias("out")))
    return F.when(F.size(secrets) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)
