"""Reader for an enrolment data directory of named Parquet tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollmatch.enrolment import ENROLMENT_SCHEMA
from rollmatch.model import Field, MatchModel, Predicate, Rule
from rollmatch.session import repartition_scan

# Timestamps are UTC values stored as timestamp_ntz, so the session time zone cannot affect results.
CHANGE_SCHEMA = (
    "change_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
    + ENROLMENT_SCHEMA.schema
)
LABEL_SCHEMA = (
    "label_id bigint, left_id bigint, right_id bigint, answer string, round_no int, "
    "labelled_at timestamp_ntz"
)
LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

SCHEMAS = {
    "enrolments": ENROLMENT_SCHEMA.schema,
    "export_lines": LINE_SCHEMA,
    "enrolment_changes": CHANGE_SCHEMA,
    "pair_labels": LABEL_SCHEMA,
    "rule_predicates": "predicate_id bigint, field string, kind string",
    "similarity_predicates": "predicate_id bigint, field string, kind string, min_cosine double",
    "model_rules": "rule_id bigint, field_a string, kind_a string, field_b string, kind_b string",
    "model_fields": "field string, comparator string, has_missing boolean",
    "model_weights": "feature string, weight double",
}


@dataclass(frozen=True)
class Dataset:
    """The tables under ``folder``. Only the small model config tables are collected."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def register(self) -> DataFrame:
        return repartition_scan(self.table("enrolments"))

    def export_lines(self) -> DataFrame:
        return self.table("export_lines")

    def changes(self) -> DataFrame:
        return self.table("enrolment_changes")

    def labels(self) -> DataFrame:
        return self.table("pair_labels")

    def predicates(self, table: str = "rule_predicates") -> dict[int, Predicate]:
        """Return the candidate predicates for blocking rules, ordered by ID."""
        rows = sorted(self.table(table).collect())
        return {row.predicate_id: Predicate(row.field, row.kind) for row in rows}

    def rules(self) -> tuple[Rule, ...]:
        """Return the saved blocking rules, ordered by ID."""
        return self.model("rules").rules

    def fields(self) -> tuple[Field, ...]:
        """Return the comparison fields in the register's column order."""
        return self.model("fields").fields

    def model(self, *parts: str) -> MatchModel:
        """Load the saved model, or only the given ``parts``: fields, rules or weights.

        The three tables have disjoint columns, so they are read in a single scan.
        """
        table_names = [
            f"model_{part}" for part in parts or ("fields", "rules", "weights")
        ]
        reader = self.spark.read.schema(
            ", ".join(SCHEMAS[name] for name in table_names)
        )
        fields, rules, weights = [], [], {}
        for row in reader.parquet(*map(self.path, table_names)).collect():
            match row.asDict():
                case {"field": str(name)}:
                    fields.append(Field(name, row.comparator, row.has_missing))
                case {"rule_id": int(rule_id)}:
                    predicates = Predicate(row.field_a, row.kind_a), Predicate(
                        row.field_b, row.kind_b
                    )
                    rules.append(Rule(rule_id, predicates))
                case {"feature": str(name)}:
                    weights[name] = row.weight
        column_order = {
            name: index for index, name in enumerate(ENROLMENT_SCHEMA.columns)
        }
        fields.sort(key=lambda field: column_order.get(field.name, len(column_order)))
        rules.sort(key=lambda rule: rule.rule_id)
        return MatchModel(tuple(fields), tuple(rules), weights)
