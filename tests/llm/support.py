"""Small test corpora and shared helpers. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row rank count kept failed words lines body counts digest length start anchor fingerprint label rate copies "
    "value kind spans piece domain word _extra_key"
).split()
EDGE_CASE_ROWS = [
    (-7, "a negative id is an id"),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "naïve 😀 text with wide\x85spaces and a \x00 byte"),
    (9005, "a row that comes twice"),
    (9005, "a row that comes twice"),
    (9006, "the lesser text of one id"),
    (9006, "the text of one id that counts"),
    (None, "a row without an id"),
]


def generate_prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text that passes the quality rules by making every third word a stop word."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "to", "with"]
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        (
            f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
            if n % 3
            else rng.choice(stop_words)
        )
        for n in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions and quoting."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in (*CLASHING_COLUMNS, "a.dotted name")
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(num_partitions)


def build_corpus(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, in ID order. Null text is treated as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def remove_repeated_spans(
    sequences: dict[int, tuple | bytes], window_size: int
) -> dict[int, tuple[list, list]]:
    """Return the removed spans and remaining tokens or bytes of each sequence, computed by brute force."""
    seen, result = set(), {}
    for doc_id, units in sequences.items():
        covered = set()
        for start in range(len(units) - window_size + 1):
            if units[start : start + window_size] in seen:
                covered.update(range(start, start + window_size))
            seen.add(units[start : start + window_size])
        starts = sorted(pos for pos in covered if pos - 1 not in covered)
        ends = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
        result[doc_id] = list(zip(starts, ends)), [
            unit for pos, unit in enumerate(units) if pos not in covered
        ]
    return result


def make_rows_with_duplicates() -> list[tuple]:
    """Build exact and near duplicates, shared passages near the window sizes, periodic texts and one long text."""
    passage = generate_prose(1, 60)
    base = generate_prose(2, 400)
    rows = [
        (n, f"{generate_prose(100 + n, n)} {passage}\n{generate_prose(200 + n, 30)}")
        for n in range(40)
    ]
    rows += [
        (50, base),
        (51, base),
        (52, base.replace(" of ", "\t\tof\n")),
        (53, base[:900] + "!" + base[900:]),
    ]
    rows += [(60 + n, " ".join(base.split()[100 : 118 + n])) for n in range(4)]
    rows += [(70 + n, base[1000 : 1098 + n]) for n in range(4)]
    rows += [
        (80, "a" * 101),
        (81, "b " * 21),
        (82, "é" * 3000),
        (83, "one two three " * 500),
        (84, "\x00" * 150),
    ]
    rows += [
        (
            90,
            f"{generate_prose(3, 30_000)} {generate_prose(3, 5000)} {generate_prose(4, 3000, vocabulary=2)}",
        ),
        (91, generate_prose(5, 50)),
    ]
    return rows + [(91, generate_prose(5, 50)), *EDGE_CASE_ROWS]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )
