"""Physical plan summaries, for comparing table layouts and catching plan regressions in tests."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from dataclasses import dataclass

from pyspark.sql import DataFrame

_PLAN_NODE_PATTERN = re.compile(r"^\(\d+\) (\w+)", re.MULTILINE)


@dataclass(frozen=True)
class PlanSummary:
    """Physical plan properties that affect scalability. Capture them before the DataFrame runs."""

    text: str

    @classmethod
    def of(cls, df: DataFrame) -> PlanSummary:
        with redirect_stdout(io.StringIO()) as output:
            df.explain("formatted")
        return cls(output.getvalue())

    @property
    def steps(self) -> Counter[str]:
        """The number of occurrences of each physical operator."""
        return Counter(_PLAN_NODE_PATTERN.findall(self.text))

    @property
    def shuffles(self) -> int:
        return self.steps["Exchange"]

    def shuffles_of(self, column: str) -> int:
        """Count shuffles that include ``column``, to distinguish detail rows from aggregates."""
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)$", self.text, re.MULTILINE
        )
        return sum(
            column in re.findall(r"(\w+)#", input_cols)
            for input_cols in exchange_inputs
        )

    @property
    def broadcasts(self) -> int:
        return self.steps["BroadcastExchange"]

    @property
    def has_keyless_join(self) -> bool:
        """Whether the plan contains a Cartesian product or a broadcast nested loop join."""
        return bool({"CartesianProduct", "BroadcastNestedLoopJoin"} & self.steps.keys())

    @property
    def runs_python(self) -> bool:
        """Whether the plan sends rows from the JVM to a Python worker."""
        return any(
            re.search("Python|Pandas|Arrow", operator) for operator in self.steps
        )

    def scan_details(self, label: str) -> str:
        """Return each scan's ``PushedFilters``, ``PartitionFilters`` or ``ReadSchema`` entry."""
        return "\n".join(re.findall(rf"^{label}: (.*)$", self.text, re.MULTILINE))
