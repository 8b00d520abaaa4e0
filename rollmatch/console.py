"""Interactive labelling of record pairs in a terminal."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row

from rollmatch.functions.literals import create_literal_df
from rollmatch.operators.labels import DISTINCT, MATCH, UNSURE

PROMPT = "Same person? (y)es, (n)o, (u)nsure, (f)inished: "
ANSWER_KEYS = {"y": MATCH, "n": DISTINCT, "u": UNSURE}
FINISH_KEY = "f"


class ConsoleLabeller:
    """Prompt for labels one batch at a time, keeping any entered before the user finishes."""

    def __init__(
        self, fields: Sequence[str], read_input: Callable[[str], str] = input
    ) -> None:
        self._fields = fields
        self._read = read_input
        self._finished = False

    def __call__(self, pairs: DataFrame) -> DataFrame | None:
        labels = []
        for pair in [] if self._finished else pairs.orderBy("place").collect():
            key = self._ask(pair)
            if key == FINISH_KEY:
                self._finished = True
                break
            labels.append((pair.left_id, pair.right_id, ANSWER_KEYS[key]))
        if not labels:
            return None
        spark = pairs.sparkSession
        return create_literal_df(
            spark, labels, left_id="bigint", right_id="bigint", answer="string"
        )

    def _ask(self, pair: Row) -> str:
        print()
        for name in self._fields:
            left, right = (pair[f"{side}_{name}"] or "" for side in ("left", "right"))
            print(f"{name:>12}  {left:<45}  {right}")
        while True:
            try:
                key = self._read(PROMPT).strip().lower()[:1]
            except EOFError:
                return FINISH_KEY
            if key == FINISH_KEY or key in ANSWER_KEYS:
                return key
