"""Find duplicate person records in a large register with Apache Spark."""

from rollmatch.model import Field, MatchModel, ModelError, Predicate, Rule

__all__ = ["Field", "MatchModel", "ModelError", "Predicate", "Rule"]
