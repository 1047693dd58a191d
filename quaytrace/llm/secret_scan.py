"""Secrets in texts: known patterns, and tokens that pass a battery of randomness tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytrace.llm.staging import staged
from quaytrace.sources.tables import read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Tokens of 16 characters on, whole, with any padding, that mix digits with letters
# or, as words do not, have small letters and a capital right after a letter.
_BODY = "A-Za-z0-9+/_-"
TOKEN = (rf"(?<![{_BODY}])(?=[{_BODY}]{{16}})(?:(?=[{_BODY}]*[0-9])(?=[{_BODY}]*[A-Za-z])"
         rf"|(?=[{_BODY}]*[a-z])(?=[{_BODY}]*[A-Za-z][A-Z]))[{_BODY}]++={{0,2}}")
# Shortest secret value of an assignment.
SHORTEST_VALUE = 12

# Lengths at which the classes of tokens start. Each class has a false-discovery
# control of its own, since the tests tell more about longer tokens. Tokens
# without digits, many of which are names in code, have classes apart.
LENGTHS = (16, 20, 28, 40, 64, 128)
# Share of wrongly dismissed tokens among all that are dismissed as not random.
FALSE_SHARE = 0.05
# Histogram cells for each factor of ten between chances, and the last cell.
_CELLS, _LAST = 8, 160


def _matches(kind: str, pattern: str, present: Column, group: int = 0) -> Column:
    """Matches of ``pattern`` in ``text``: the length of the text since the one before, their own, and the token.

    ``present`` is a cheap test that skips most texts.
    """
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(
        F.slice(F.transform(F.split("text", pattern, -1), F.length), 1, F.size(whole)).alias("gap"),
        F.transform(whole, F.length).alias("size"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("token"))
    return F.when(present, F.transform(pieces, lambda x: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), x["gap"].alias("gap"), x["size"].alias("size"), x["token"].alias("token")))).otherwise(
        F.array().cast("array<struct<kind:int,gap:int,size:int,token:string>>"))


def _placed(found: DataFrame) -> DataFrame:
    """``row, kind, start, end, token`` of all matches, without random tokens that overlap a span of another kind.

    Places are running sums over a text's matches, and overlaps show between neighbours in
    the order of places, so that the work grows with the number of matches.
    """
    marks = found.select("row", F.posexplode("matches").alias("pos", "m")).select("row", "pos", "m.*").repartition("row")
    so_far = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    spans = marks.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")).withColumn(
        "start", F.col("end") - F.col("size")).where((F.col("kind") != KINDS.index("assign")) | (F.length("token") >= SHORTEST_VALUE))
    known = F.col("kind") != KINDS.index("random")
    ahead = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    near = spans.withColumns({"last_end": F.max(F.when(known, F.col("end"))).over(ahead),
                              "next_start": F.min(F.when(known, F.col("start"))).over(behind)})
    apart = (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", F.col("end")) >= F.col("end"))
    return near.where(known | apart).select("row", "kind", "start", "end", "token")


def _tail(z: str) -> str:
    """Chance of a normal value beyond ``z``, by the logistic approximation."""
    return f"(1 / (1 + exp(least(700D, 1.5976 * ({z}) + 0.070565 * power({z}, 3)))))"


def _tested(tokens: str) -> Column:
    """Adds to each token its length and the chance of looking so ordered if it were random.

    The encoding is the smallest alphabet that fits: hexadecimal, base 32,
    letters of one case with digits, letters of both cases, or base 64.
    *Uniformity*: chi-squared over the alphabet, from the number of equal pairs, and
    over its parts, from the shares of digits and, where both cases occur, of capitals.
    *Runs*: changes between digits (capitals, where there are no digits) and
    other characters against their number in random order. *Serial
    correlation* of neighbouring character codes. The chance is that of the most
    telling test, times five for having tried as many.
    """
    coded = f"""transform({tokens}, t -> struct(t.start as start, t.end as end,
        transform(filter(split(rtrim('=', t.token), ''), c -> c != ''), c -> ascii(c)) as codes,
        case when rtrim('=', t.token) rlike '^([0-9a-f]+|[0-9A-F]+)$' then 16D
             when rtrim('=', t.token) rlike '^[A-Z2-7]+$' then 32D
             when rtrim('=', t.token) rlike '^([0-9a-z]+|[0-9A-Z]+)$' then 36D
             when t.token rlike '[0-9]' then 64D else 52D end as letters,
        not t.token rlike '[0-9]' as no_digits))"""
    def marked(code: str) -> str:
        return f"if(t.no_digits, {code} between 65 and 90, {code} between 48 and 57)"

    def share(count: str, expected: str) -> str:
        return f"abs({count} - t.n * {expected}) / sqrt(t.n * {expected} * (1 - {expected}))"

    counted = f"""transform({coded}, t -> struct(t.start as start, t.end as end, t.letters as letters, t.no_digits as no_digits,
        cast(size(t.codes) as double) as n,
        aggregate(array_distinct(t.codes), 0D, (s, c) -> s + power(size(filter(t.codes, x -> x = c)), 2)) as squares,
        cast(size(filter(t.codes, c -> {marked('c')})) as double) as digits,
        cast(size(filter(t.codes, c -> c between 65 and 90)) as double) as capitals,
        exists(t.codes, c -> c between 97 and 122) as small,
        1D + aggregate(zip_with(slice(t.codes, 1, size(t.codes) - 1), slice(t.codes, 2, size(t.codes)),
            (a, b) -> int({marked('a')} != {marked('b')})), 0, (s, x) -> s + x) as runs,
        aggregate(t.codes, 0D, (s, c) -> s + c) / size(t.codes) as mean, t.codes as codes))"""
    summed = f"""transform({counted}, t -> struct(t.start as start, t.end as end, t.n as n, t.no_digits as no_digits, t.runs as runs,
        (t.squares * t.letters / t.n - t.n - (t.letters - 1)) / sqrt(2 * (t.letters - 1) * (1 - 1 / t.n)) as uneven,
        2 * t.digits * (t.n - t.digits) / t.n as mixed,
        if(t.no_digits, 0D, {share('t.digits', "case t.letters when 32D then 6D else 10D end / t.letters")}) as numeric,
        if(t.small and t.capitals > 0, {share('t.capitals', '26D / t.letters')}, 0D) as upper,
        aggregate(zip_with(slice(t.codes, 1, size(t.codes) - 1), slice(t.codes, 2, size(t.codes)),
            (a, b) -> (a - t.mean) * (b - t.mean)), 0D, (s, x) -> s + x)
            / greatest(1D, aggregate(t.codes, 0D, (s, c) -> s + power(c - t.mean, 2))) * sqrt(t.n) as serial))"""
    runs = "abs(t.runs - t.mixed - 1) / sqrt(greatest(0.05D, t.mixed * (t.mixed - 1) / (t.n - 1)))"
    return F.expr(f"""transform({summed}, t -> struct(t.start as start, t.end as end, int(t.n) as n, t.no_digits as no_digits,
        least(1D, 5 * least({_tail('t.uneven')}, 2 * {_tail(runs)}, 2 * {_tail('abs(t.serial)')},
            2 * {_tail('t.numeric')}, 2 * {_tail('t.upper')})) as chance))""")


def _class(n: Column, no_digits: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, LENGTHS)), lambda x: x <= n)) + F.when(no_digits, len(LENGTHS) + 1).otherwise(0)


def _cell(chance: Column) -> Column:
    return F.least(F.lit(_LAST), F.floor(-F.log10(F.greatest(chance, F.lit(1e-30))) * _CELLS)).cast("int")


def _dismissal(tokens: DataFrame) -> dict[int, int]:
    """For each class, the first histogram cell whose tokens are dismissed as not random.

    Benjamini and Hochberg's procedure on the counted cells, with every chance
    read as the largest of its cell.
    """
    counts: dict[int, dict[int, int]] = {}
    for row in tokens.groupBy(_class(F.col("n"), F.col("no_digits")).alias("size"), _cell(F.col("chance")).alias("cell")).count().collect():
        counts.setdefault(row["size"], {})[row["cell"]] = row["count"]
    limits = {}
    for size, cells in counts.items():
        total, sofar, limits[size] = sum(cells.values()), 0, _LAST + 1
        for cell in sorted(cells, reverse=True):
            sofar += cells[cell]
            if 10 ** (-cell / _CELLS) * total <= FALSE_SHARE * sofar:
                limits[size] = cell
    return limits


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id, text``; null reads as empty).

    Arrays ``assign, access, hex, random`` of ``start, end`` in code points, end
    exclusive: assignments to a name like password with a value of 12 characters
    on, access keys, long hexadecimal numbers, and further tokens that are
    random by all tests. A token is dismissed when the tests show an order in
    it that chance would not give, with a controlled share of false dismissals
    among tokens of about its length in the whole table. Random tokens that
    touch a span of another kind are left out. Only built-in functions run.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matches = F.concat(
        _matches("assign", ASSIGN, F.col("text").rlike(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""), group=2),
        _matches("access", ACCESS, F.contains("text", F.lit("AKIA"))),
        _matches("hex", HEX, F.col("text").rlike(HEX)),
        _matches("random", TOKEN, F.col("text").rlike(TOKEN)))
    found = staged(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches")))
    is_random = F.col("kind") == KINDS.index("random")
    spans = staged(_placed(found).select("row", "kind", "start", "end", F.when(
        is_random, F.get(_tested("array(struct(start, end, token))"), F.lit(0))).alias("test")))
    limits = _dismissal(spans.where(is_random).select("test.*"))
    limit = F.array(*[F.lit(limits.get(i, _LAST + 1)) for i in range(2 * len(LENGTHS) + 2)])
    stays = ~is_random | (_cell(F.col("test.chance")) < F.get(limit, _class(F.col("test.n"), F.col("test.no_digits"))))
    listed = spans.where(stays).groupBy("row").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("kind") == i, F.struct("start", "end")))).alias(k) for i, k in enumerate(KINDS)])
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.select("row", "doc_id").join(listed, "row", "left").select("doc_id", *[F.coalesce(k, none).alias(k) for k in KINDS])


def _listed(*kinds: str) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    def of_kind(number: int):
        return lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"))

    marked = F.concat(*[F.transform(k, of_kind(KINDS.index(k))) for k in kinds])
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(marked), lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the known patterns' spans, and all spans."""
    return secret_spans(read_table(spark, base, "documents")).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:-1]],
        F.sha2(_listed(*KINDS[:-1]), 256).alias("base_sha256"), _listed(*KINDS).alias("spans"))
