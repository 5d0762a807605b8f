"""Small test corpora with edge-case rows. All words and texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "size",
        "rank",
        "range",
        "hash",
        "shard",
        "kept",
        "taken",
        "text_key",
    ),
    *("verdict", "features", "host", "n_words", "start", "a.b"),
)

EDGE_CASE_TEXTS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\x0b\x0c "),
    (9_004, "one"),
    (9_005, "ONE"),
    (9_006, "Écu  écu\u00a0 écu\u2003\u2003 \n\n 漢字 🙂\x00 <|endoftext|> it's  "),
    (9_007, "a row that comes twice with the same id and the very same words in it"),
    (9_007, "a row that comes twice with the same id and the very same words in it"),
    (9_007, "another text under an id that is already taken by two other rows"),
    (None, "a row that comes twice with the same id and the very same words in it"),
    (None, "a text of its own that has no id at all, and is long enough to matter"),
    (None, None),
    (-(2**63), "the smallest id there is"),
    (2**63 - 2, "the smallest id there is"),
]


class TextGenerator:
    """Generates synthetic text from random syllables."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ner tu sha vo ri pel dun ä"
    ):
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def word(self) -> str:
        return "".join(
            self.random.choices(self._syllables, k=self.random.randint(2, 4))
        )

    def text(self, n_words: int) -> str:
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` after ``n_edits`` random word substitutions, deletions or insertions."""
        words = text.split()
        for _ in range(n_edits):
            index = self.random.randrange(len(words))
            words[index : index + 1] = [
                self.word() for _ in range(self.random.randint(0, 2))
            ]
        return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], column_names: str = "doc_id text"
) -> DataFrame:
    """Build a repartitioned DataFrame with an id, string columns and ``CONFLICTING_COLUMNS``."""
    rows, (id_column, *string_columns) = list(rows), column_names.split()
    dtypes = {id_column: pa.int64(), **dict.fromkeys(string_columns, pa.string())}
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(dtypes.items())
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def to_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns and count the occurrences of each row."""
    return Counter(map(tuple, df.select(*columns).collect()))


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
