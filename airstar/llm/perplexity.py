"""Quality rules for texts, and how unusual a text is to a model of its language.

The model is a modified Kneser-Ney model of runs of five characters, one for each language,
and grows with the corpus. Spark counts the runs of all texts and works out their
probabilities. They are stored by the runs' hashes, sorted and divided into files by
language and range of hashes, so that a task holds only a few ranges at a time.

The texts are halved by their hashes, and each half is judged by what the other one
taught. A text thus never vouches for itself, however odd its runs are.

A text is kept if its perplexity lies within a band of its language. Both ends reject:
noise is hard to predict, and endless repetition is too easy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.llm.storage import reading, run_folder, staged
from airstar.sources.tables import read_table

ORDER = 5
EDGE = "\n" * (ORDER - 1)  # stands around every text
CHARACTERS = 0x110000  # that Unicode has room for
ALPHABET = 7000  # ALPHABET ** ORDER numbers fit 64 bits
CHUNK = 1 << 22  # characters counted at once
PIECE = 1 << 18  # characters judged at once
RANGE_ROWS = 1 << 18  # expected in a file of the largest language
WINDOW = 5  # words
BAND = 4.0  # times the distance from the median to the outer percentiles
OUTER = 0.1

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_DIGITS = bytes(48 if 48 <= b < 58 else b or 1 for b in range(256))
# Random odd factors of the characters from the last one back, and a mark of contexts.
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, ORDER + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_CONTEXT = _FACTORS[ORDER]


def plain(text: str) -> str:
    """Lower case with single spaces."""
    return " ".join(text.lower().split())


def characters(texts: list[str]) -> np.ndarray:
    """Code points of plain texts with edges around them; all digits are alike."""
    joined = EDGE + "".join([t + EDGE for t in texts])
    return np.frombuffer(joined.encode().translate(_DIGITS).decode().encode("utf-32-le"), np.uint32)


def distinct_runs(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different runs, one string each, and how often they occur."""
    alphabet = np.flatnonzero(np.bincount(codes))
    if len(alphabet) > ALPHABET:
        half = len(codes) // 2
        yield from distinct_runs(codes[:half + ORDER - 1])
        yield from distinct_runs(codes[half:])
        return
    number = np.zeros(alphabet[-1] + 1, np.uint64)
    number[alphabet] = np.arange(len(alphabet))
    numbers, size = number[codes], np.uint64(len(alphabet))
    runs = numbers[:len(codes) - ORDER + 1].copy()
    for k in range(1, ORDER):
        runs *= size
        runs += numbers[k:len(codes) - ORDER + 1 + k]
    runs.sort()
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    counts, runs = np.diff(np.append(first, len(runs))), runs[first]
    found = np.empty((len(runs), ORDER), np.uint32)
    for k in range(ORDER - 1, -1, -1):
        runs, last = np.divmod(runs, size)
        found[:, k] = alphabet[last.astype(np.int64)]
    yield found.view(f"<U{ORDER}").ravel(), counts


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run occurs in the texts of each model ``of``, from ``text, of``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for of, texts in held.items():
                for runs, counts in distinct_runs(characters(texts)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(runs), of)), pa.array(runs, pa.string()), pa.array(counts)],
                        ["of", "run", "n"])

        held, size = defaultdict(list), 0
        for batch in batches:
            for text, of in zip(batch.column(0), batch.column(1).to_pylist()):
                held[of].append(plain(text.as_py()))
                size += len(held[of][-1])
                if size > CHUNK:
                    yield from counted()
                    held, size = defaultdict(list), 0
        yield from counted()

    return (docs.where("text is not null").select("text", "of").mapInArrow(run, "of long, run string, n long")
            .groupBy("of", "run").agg(F.sum("n").alias("n")))


def kneser_ney(counted: DataFrame, folder: str) -> list[DataFrame]:
    """For runs of one character up to ORDER: ``of, run, context, chance, rest``.

    ``chance`` is the probability of a run's last character after the others, its
    context, and ``rest`` what the context leaves to characters never seen after it. The
    discounts for runs seen once, twice and more often come from the numbers of runs seen
    once to four times; shorter runs count in how many contexts they occur.
    """
    levels = [staged(counted, f"{folder}/runs-{ORDER}")]
    for size in range(ORDER - 1, 0, -1):
        levels.append(staged(levels[-1].groupBy("of", F.expr("substring(run, 2)").alias("run"))
                             .agg(F.count("*").alias("n")), f"{folder}/runs-{size}"))
    chances: list[DataFrame] = []
    for size, level in enumerate(reversed(levels), 1):
        seen = level.groupBy("of").agg(*[F.greatest(F.count_if(F.col("n") == k), F.lit(1)).alias(f"n{k}")
                                         for k in (1, 2, 3, 4)])
        cuts = seen.withColumn("y", F.expr("n1 / (n1 + 2 * n2)")).selectExpr(
            "of", "greatest(0, least(0.95D, 1 - 2 * y * n2 / n1)) cut1",
            "greatest(0, least(1.9D, 2 - 3 * y * n3 / n2)) cut2",
            "greatest(0, least(2.85D, 3 - 4 * y * n4 / n3)) cut3")
        context = Window.partitionBy("of", "context")
        # One row per model is broadcast.
        rows = (level.join(F.broadcast(cuts), "of")
                .withColumn("cut", F.expr("case n when 1 then cut1 when 2 then cut2 else cut3 end"))
                .withColumn("context", F.expr(f"substring(run, 1, {size - 1})"))
                .withColumn("total", F.sum("n").over(context))
                .withColumn("rest", F.sum("cut").over(context) / F.col("total")))
        if chances:
            shorter = chances[-1].select("of", F.col("run").alias("tail"), F.col("chance").alias("shorter"))
            rows = rows.withColumn("tail", F.expr("substring(run, 2)")).join(shorter, ["of", "tail"])
        else:
            rows = rows.withColumn("shorter", F.lit(1 / CHARACTERS))
        chances.append(staged(rows.selectExpr(
            "of", "run", "context", "(n - cut) / total + rest * shorter chance", "rest"), f"{folder}/chances-{size}"))
    return chances


def stored(chances: list[DataFrame], folder: str) -> tuple[int, dict[tuple[int, int], str]]:
    """Write the logarithms sorted by hash; the bits that number a range, and all files."""
    rows = None
    for level in chances:
        both = level.selectExpr("of", "run", "ln(chance) value", "false context").unionAll(
            level.groupBy("of", "context").agg(F.max("rest").alias("rest"))
            .selectExpr("of", "context", "ln(greatest(rest, 1e-9D))", "true"))
        rows = both if rows is None else rows.unionAll(both)
    largest = chances[-1].groupBy("of").count().agg(F.max("count")).first()[0] or 0
    bits = max(1, (2 * largest // RANGE_ROWS).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = "".join([r.rjust(ORDER, "\0") for r in batch.column(1).to_pylist()])
            codes = np.frombuffer(runs.encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
            hashes = (codes[:, ::-1] * _FACTORS[:ORDER]).sum(1, dtype=np.uint64)
            hashes += np.where(batch.column(3).to_numpy(zero_copy_only=False), _CONTEXT, np.uint64(0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((hashes >> np.uint64(64 - bits)).astype(np.int64)),
                 pa.array(hashes.view(np.int64)), batch.column(2).cast(pa.float32())],
                ["of", "part", "hash", "value"])

    (rows.mapInArrow(run, "of long, part long, hash long, value float").repartition("of", "part")
     .sortWithinPartitions("of", "part", "hash").write.partitionBy("of", "part").parquet(folder))
    files = {}
    for path in model_files(chances[0].sparkSession, folder):
        of, part = (int(x.partition("=")[2]) for x in path.split("/")[-3:-1])
        files[of, part] = path
    return bits, files


def model_files(spark: SparkSession, folder: str) -> list[str]:
    return [unquote(f) for f in spark.read.schema("hash long, value float").parquet(folder).inputFiles()]


@lru_cache(maxsize=48)
def hash_range(path: str, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Sorted hashes and values of a file, and where the hashes with the same top bits start."""
    with reading(path) as file:
        table = pq.ParquetFile(file).read(["hash", "value"])
    hashes = table["hash"].to_numpy().view(np.uint64)
    more = max(1, len(hashes).bit_length())
    first = (hashes[0] >> np.uint64(64 - bits)) << np.uint64(more)
    tops = (hashes >> np.uint64(64 - bits - more)) - first
    starts = np.searchsorted(tops, np.arange(1 << more, dtype=np.uint64)).astype(np.int32)
    # The last hash of all ends every search.
    return (np.append(hashes, np.uint64(2 ** 64 - 1)), np.append(table["value"].to_numpy(), np.float32(np.nan)),
            starts, more)


def values_of(hashes: np.ndarray, of: int, bits: int, files: dict) -> np.ndarray:
    """The stored value of every hash, NaN where there is none."""
    values = np.full(len(hashes), np.nan, np.float32)
    parts = (hashes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
    order = np.argsort(parts, kind="stable")
    ends = np.flatnonzero(np.diff(parts[order])) + 1
    for here in np.split(order, ends):
        path = files.get((of, int(parts[here[0]]))) if len(here) else None
        if path is None:
            continue
        keys, found, starts, more = hash_range(path, bits)
        sought = hashes[here]
        at = starts[(sought >> np.uint64(64 - bits - more)) & np.uint64((1 << more) - 1)]
        behind = np.flatnonzero(keys[at] < sought)
        while len(behind):
            at[behind] += 1
            behind = behind[keys[at[behind]] < sought[behind]]
        values[here] = np.where(keys[at] == sought, found[at], np.float32(np.nan))
    return values


def losses(texts: list[str], of: int, bits: int, files: dict) -> np.ndarray:
    """The mean log-loss of a character of each plain text under the model ``of``."""
    codes = characters(texts).astype(np.uint64)
    n = len(codes) - ORDER + 1
    # Hashes of the runs that end at a place, by length; the first place has a context too.
    hashes = [np.zeros(n, np.uint64)]
    for k in range(ORDER):
        hashes.append(hashes[-1] + codes[ORDER - 1 - k:len(codes) - k] * _FACTORS[k])
    before = [np.zeros(n, np.uint64)]
    for k in range(ORDER - 1):
        before.append(before[-1] + codes[ORDER - 2 - k:len(codes) - 1 - k] * _FACTORS[k])
    chances, open_ = np.zeros(n), np.arange(n)
    for size in range(ORDER, 0, -1):
        values = values_of(hashes[size][open_], of, bits, files)
        unseen = np.isnan(values)
        chances[open_] += np.where(unseen, 0, values)
        open_ = open_[unseen]
        chances[open_] += np.nan_to_num(values_of(before[size - 1][open_] + _CONTEXT, of, bits, files))
    chances[open_] -= np.log(CHARACTERS)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + len(EDGE)) - sizes - len(EDGE)
    return -np.add.reduceat(chances, starts) / (sizes + 1)


def base_rules(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    blank = len(raw) - len(raw.translate(None, _SPACE))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACE)]
    repeated = 0
    if n > WINDOW and len(set(words)) < n:
        numbers: dict[bytes, int] = {}
        ids = np.fromiter([numbers.setdefault(w, len(numbers)) for w in words], np.int64, n)
        later = [ids[k:n - WINDOW + 1 + k] for k in range(WINDOW)]
        hashed = later[0]
        for ids in later[1:]:
            hashed = hashed * 0x9E3779B97F4A7C1 + ids
        if len(np.unique(hashed)) < len(hashed):
            # Numbered anew with every further word, so equal numbers mean equal words.
            windows = later[0]
            for ids in later[1:]:
                windows = np.unique(windows * len(numbers) + ids, return_inverse=True)[1]
            twice = np.flatnonzero(np.bincount(windows)[windows] > 1)
            marks = np.zeros(n + 1, np.int64)
            marks[twice] += 1
            marks[twice + WINDOW] -= 1
            repeated = int((np.cumsum(marks) > 0).sum())
    return n, len(text) - blank, symbols, len(lines) - len(set(lines)), repeated


def measured(docs: DataFrame, folder: str) -> DataFrame:
    """Per row of ``doc_id, text, lang`` the base rules and the mean log-loss of a character."""
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    counted = count_runs(docs.select("text", F.xxhash64("lang", half).alias("of")))
    bits, files = stored(kneser_ney(counted, folder), f"{folder}/model")
    known = {of for of, _ in files}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules, found, held = [], [None] * len(batch), defaultdict(list)

            def judge(of: int) -> None:
                places, texts = zip(*held.pop(of))
                for place, loss in zip(places, losses(list(texts), of, bits, files).tolist()):
                    found[place] = loss

            sizes: dict[int, int] = defaultdict(int)
            for place, (text, of) in enumerate(zip(batch.column(2), batch.column(3).to_pylist())):
                text = text.as_py() or ""
                rules.append(base_rules(text))
                if text and of in known:
                    held[of].append((place, plain(text)))
                    sizes[of] += len(text)
                    if sizes[of] > PIECE:
                        judge(of)
                        sizes[of] = 0
            for of in list(held):
                judge(of)
            columns = zip(*rules) if rules else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(c, pa.int64()) for c in columns],
                 pa.array(found, pa.float64())], ["doc_id", "lang", *names, "loss"])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join(["doc_id long", "lang string", *[f"{c} long" for c in names], "loss double"])
    other = F.xxhash64("lang", 1 - half).alias("of")
    return staged(docs.select(F.col("doc_id").cast("long"), "lang", "text", other).mapInArrow(run, schema),
                  f"{folder}/measured")


def judged(docs: DataFrame, folder: str, band: float = BAND) -> DataFrame:
    """Measure every text of ``doc_id, text, lang`` and decide whether it is kept.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in windows of
    five that occur twice. Other texts are kept if their log-perplexity is no further
    from the language's median than ``band`` times the distance of the outer
    percentiles; texts that fail don't shape the band. A null or empty text has no words and
    fails; rows without a language are a language of their own. A text that has no others
    of its language to be measured by is kept. Repeated rows are judged alike, other columns ignored.
    """
    rows = measured(docs, folder)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    q = F.percentile_approx("loss", F.array(F.lit(OUTER), F.lit(0.5), F.lit(1 - OUTER)), F.lit(10000))
    bands = rows.where(~failed & F.col("loss").isNotNull()).groupBy(F.col("lang").alias("of")).agg(q.alias("q")).select(
        "of", (F.col("q")[1] - band * (F.col("q")[1] - F.col("q")[0])).alias("low"),
        (F.col("q")[1] + band * (F.col("q")[2] - F.col("q")[1])).alias("high"))
    usual = F.coalesce(F.col("loss").between(F.col("low"), F.col("high")), F.lit(True))
    return (rows.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & usual).alias("kept"),
                    F.exp("loss").alias("perplexity")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents."""
    return judged(read_table(spark, tables_dir, "documents"), run_folder(spark, "quality"))
