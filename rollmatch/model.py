"""The match model definition: compared fields, blocking rules and feature weights."""

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

RECALL_TARGET = 0.9
MATCH_THRESHOLD = 0.5
REPORT_THRESHOLD = 0.7

BIAS = "bias"
COMPARATORS = ("text", "date")
TEXT_KINDS = (
    "whole",
    "first3",
    "last13",
    "first_word",
    "last_word",
    "each_word",
    "sorted_words",
)
DATE_KINDS = ("full_date", "year_month", "year_only")
SIMILARITY_KINDS = {
    f"cosine{percent}": percent / 100 for percent in (40, 60, 70, 80, 90)
}


class ModelError(ValueError):
    """Raised when a model is incomplete, inconsistent, or incompatible with the records."""


@dataclass(frozen=True)
class FieldView:
    """A record field normalised to lower-case text or parsed as a date; null if missing."""

    field: str
    reading: str

    @property
    def column(self) -> str:
        return f"{self.field}_as_{self.reading}"


@dataclass(frozen=True)
class Field:
    """A compared field. With ``has_missing``, a missing value is a feature, not a mismatch."""

    name: str
    comparator: str = "text"
    has_missing: bool = False

    def __post_init__(self) -> None:
        if self.comparator not in COMPARATORS:
            raise ModelError(f"unknown comparator {self.comparator!r} for {self.name}")

    @property
    def view(self) -> FieldView:
        return FieldView(self.name, self.comparator)

    @property
    def distance_feature(self) -> str:
        return f"d_{self.name}"

    @property
    def missing_feature(self) -> str:
        return f"miss_{self.name}"


@dataclass(frozen=True)
class Predicate:
    """Derives blocking tokens from one field. Records that share a token are candidate matches."""

    field: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in (*TEXT_KINDS, *DATE_KINDS, *SIMILARITY_KINDS):
            raise ModelError(f"unknown predicate {self.kind!r} on {self.field}")

    def __str__(self) -> str:
        return f"{self.kind}({self.field})"

    @property
    def view(self) -> FieldView:
        return FieldView(self.field, "date" if self.kind in DATE_KINDS else "text")

    @property
    def column(self) -> str:
        return f"{self.field}_by_{self.kind}"

    @property
    def vector_column(self) -> str:
        return f"{self.field}_as_vector"

    @property
    def needs_index(self) -> bool:
        """Whether the tokens depend on the field's values in other records."""
        return self.kind in SIMILARITY_KINDS

    @property
    def has_many_pieces(self) -> bool:
        return self.kind == "each_word" or self.needs_index


@dataclass(frozen=True)
class Rule:
    """A blocking rule that groups records sharing a token for each of its predicates."""

    rule_id: int
    predicates: tuple[Predicate, ...]

    def __post_init__(self) -> None:
        if len(self.predicates) not in (1, 2):
            raise ModelError(f"rule {self.rule_id} must have one or two predicates")

    def __str__(self) -> str:
        return " & ".join(map(str, self.predicates))

    @property
    def name(self) -> str:
        """A canonical name, independent of predicate order, e.g. ``nome:cosine80+sexo:whole``."""
        return "+".join(
            sorted(
                f"{predicate.field}:{predicate.kind}" for predicate in self.predicates
            )
        )

    @property
    def needs_index(self) -> bool:
        return any(predicate.needs_index for predicate in self.predicates)


def default_predicates(fields: Iterable[Field]) -> list[Predicate]:
    """Return every predicate that applies to one of ``fields`` and needs no index."""
    kinds = {"text": TEXT_KINDS, "date": DATE_KINDS}
    return [
        Predicate(item.name, kind) for item in fields for kind in kinds[item.comparator]
    ]


def get_distinct_predicates(rules: Iterable[Rule]) -> list[Predicate]:
    """Return the distinct predicates used by ``rules``."""
    return list(
        dict.fromkeys(predicate for rule in rules for predicate in rule.predicates)
    )


@dataclass(frozen=True)
class MatchModel:
    """Fields, blocking rules and logistic weights. Each job reads only the parts that it needs."""

    fields: tuple[Field, ...] = ()
    rules: tuple[Rule, ...] = ()
    weights: Mapping[str, float] = field(default_factory=dict, hash=False)

    @property
    def feature_names(self) -> list[str]:
        distances = [item.distance_feature for item in self.fields]
        return distances + [
            item.missing_feature for item in self.fields if item.has_missing
        ]

    @property
    def views(self) -> list[FieldView]:
        """The distinct field views used for comparison or blocking."""
        return list(
            dict.fromkeys(
                item.view
                for item in (*self.fields, *get_distinct_predicates(self.rules))
            )
        )

    @property
    def field_names(self) -> list[str]:
        """The record columns that the model compares or blocks on."""
        return list(dict.fromkeys(view.field for view in self.views))

    @property
    def view_columns(self) -> list[str]:
        return [view.column for view in self.views]

    @property
    def favours_copies(self) -> bool:
        """Whether an exact duplicate always scores at least as high as any other candidate."""
        return all(weight <= 0 for name, weight in self.weights.items() if name != BIAS)

    def with_rule(self, *predicates: Predicate) -> "MatchModel":
        """Return a copy of this model with an additional blocking rule."""
        rule_id = max((rule.rule_id for rule in self.rules), default=0) + 1
        return replace(self, rules=(*self.rules, Rule(rule_id, predicates)))

    def with_field(
        self, new_field: Field, weight_deltas: Mapping[str, float]
    ) -> "MatchModel":
        """Return a copy with ``new_field`` appended and ``weight_deltas`` added to the weights."""
        updated_weights = {
            name: self.weights.get(name, 0.0) + delta
            for name, delta in weight_deltas.items()
        }
        return replace(
            self,
            fields=(*self.fields, new_field),
            weights={**self.weights, **updated_weights},
        )

    def require_columns(self, columns: Iterable[str]) -> None:
        """Raise ``ModelError`` if ``columns`` lacks a field used for comparison or blocking."""
        missing = set(self.field_names) - set(columns)
        if missing:
            raise ModelError(f"the records lack the model's fields {sorted(missing)}")

    def require_weights(self) -> None:
        """Raise ``ModelError`` unless there is exactly one finite weight per feature, plus bias."""
        mismatched = {BIAS, *self.feature_names} ^ set(self.weights)
        if mismatched:
            raise ModelError(f"weights and features disagree on {sorted(mismatched)}")
        if not all(map(math.isfinite, self.weights.values())):
            raise ModelError("weights must be finite")

    def require_standalone_keys(self) -> None:
        """Raise ``ModelError`` for similarity rules, whose block keys depend on the whole table."""
        indexed = [
            str(predicate)
            for predicate in get_distinct_predicates(self.rules)
            if predicate.needs_index
        ]
        if indexed:
            raise ModelError(f"{indexed} depend on the whole register; use a full run")

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "MatchModel":
        try:
            data = json.loads(text)
            rules = tuple(
                Rule(
                    rule["rule_id"],
                    tuple(Predicate(**item) for item in rule["predicates"]),
                )
                for rule in data["rules"]
            )
            return cls(
                tuple(Field(**item) for item in data["fields"]), rules, data["weights"]
            )
        except (json.JSONDecodeError, KeyError, TypeError) as error:
            raise ModelError(f"not a whole model: {error}") from error
