"""A trained tree ensemble, stored as JSON and evaluated as a single SQL expression."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.pii.candidates import FEATURES

DEFAULT_MODEL = Path(__file__).with_name("default_model.json")

# Either a leaf value or [feature name, split threshold, left subtree, right subtree]. Values <= threshold go left.
Tree = float | list


@dataclass(frozen=True)
class SpanModel:
    """A span classifier whose probability is the logistic function of `intercept` + `slope` * the sum of the `trees`.

    A span is classified as PII when its probability is at least the `thresholds` entry for its kind.
    """

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def load(cls, path: str | Path = DEFAULT_MODEL) -> SpanModel:
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def save(self, path: str | Path) -> None:
        params = asdict(self)
        trees = ",\n".join(json.dumps(tree) for tree in params.pop("trees"))
        Path(path).write_text(
            f'{json.dumps(params)[:-1]}, "trees": [\n{trees}\n]}}\n', encoding="utf-8"
        )

    def probabilities(self, features_expr: str) -> Column:
        """Return one probability per element of `features_expr`, a SQL expression for an array of feature arrays."""
        margin = f"aggregate(array({', '.join(map(_tree_to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"
        return F.expr(
            f"transform({features_expr}, row -> 1 / (1 + exp(-({self.intercept}D + {self.slope}D * {margin}))))"
        )


def _tree_to_sql(tree: Tree) -> str:
    if not isinstance(tree, list):
        return f"{tree}D"
    feature, threshold, left, right = tree
    return f"IF(row[{list(FEATURES).index(feature)}] <= {threshold}D, {_tree_to_sql(left)}, {_tree_to_sql(right)})"
