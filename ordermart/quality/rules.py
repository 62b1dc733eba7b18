"""Data quality rule types, evaluated with one scan per model and one shared shuffle.

Each rule defines a `CountSpec` that selects values from its model. Occurrences are counted per value, alongside
those of the referenced parent key, and each rule's failures are derived from those counts. Models are never
joined to each other, so hot or null keys cause no skew. Each key is shuffled once regardless of how many rules
use it, and rows that pass row-level checks add no shuffle data. A key that isn't compared with another model is
pre-aggregated within its own model, which needs no shuffle if the model was just grouped or joined by that key.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import sql_literal
from ordermart.operators.frames import sum_by_key, create_literal_df, union_all

FindRows = Callable[[Mapping[str, DataFrame]], DataFrame]


class CountSpec(NamedTuple):
    """Specifies a count of the `source` rows matching `condition`, grouped by `value`. Both are SQL expressions."""

    source: str | FindRows | DataFrame
    condition: str
    value: str = "NULL"


def _non_null_spec(model: str, column: str) -> CountSpec:
    return CountSpec(model, f"{column} IS NOT NULL", column)


@dataclass(frozen=True)
class Rule:
    """An expectation on one column of a model. Reported under its `label`, defaulting to the rule type's `name`."""

    model: str
    column: str
    label: str | None = field(default=None, kw_only=True)

    name: ClassVar[str]
    # SQL expression for one value's failure count, in terms of `marks` (its matching row count) and `has_parent`.
    failures: ClassVar[str] = "marks"

    def mark(self) -> CountSpec:
        """Return the spec for the values this rule counts."""
        raise NotImplementedError

    def parent_mark(self) -> CountSpec:
        """Return the spec for the parent values to match against. Defaults to the rule's own spec."""
        return self.mark()


@dataclass(frozen=True)
class NotNull(Rule):
    """Counts one failure per row with a null value."""

    name = "not_null"

    def mark(self) -> CountSpec:
        return CountSpec(self.model, f"{self.column} IS NULL")


@dataclass(frozen=True)
class Unique(Rule):
    """Counts one failure per non-null value that occurs more than once."""

    name = "unique"
    failures = "IF(marks > 1, 1, 0)"

    def mark(self) -> CountSpec:
        return _non_null_spec(self.model, self.column)


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Counts one failure per distinct non-null value that is not in `values`."""

    values: tuple[str | int, ...]

    name = "accepted_values"
    failures = "1"

    def mark(self) -> CountSpec:
        accepted = ", ".join(map(sql_literal, self.values))
        return CountSpec(self.model, f"{self.column} NOT IN ({accepted})", self.column)


@dataclass(frozen=True)
class Relationship(Rule):
    """Counts one failure per row whose foreign key has no match in the same column of the `parent` model."""

    parent: str
    null_passes: bool = True

    name = "relationships"
    failures = "IF(has_parent, 0, marks)"

    def mark(self) -> CountSpec:
        return (
            _non_null_spec(self.model, self.column)
            if self.null_passes
            else CountSpec(self.model, "TRUE", self.column)
        )

    def parent_mark(self) -> CountSpec:
        return _non_null_spec(self.parent, self.column)


@dataclass(frozen=True)
class NoRows(Rule):
    """A custom rule that counts one failure per row returned by `find(models)`."""

    find: FindRows

    name = "no_rows"

    def mark(self) -> CountSpec:
        return CountSpec(self.find, "TRUE")


class _RuleEvaluation:
    """Evaluates rules by grouping their distinct count specs into `families`: a parent spec, then its child specs."""

    def __init__(self, models: Mapping[str, DataFrame], rules: Sequence[Rule]):
        if not rules:
            raise ValueError("there are no rules to evaluate")
        resolve_source = cache(
            lambda source: source(models) if callable(source) else models[source]
        )
        self.families: dict[CountSpec, list[CountSpec]] = {}
        self.formulas = list(dict.fromkeys(rule.failures for rule in rules))
        self.formulas_of: dict[CountSpec, list[str]] = defaultdict(list)
        entries = []
        for rule_index, rule in enumerate(rules):
            rule_spec, parent_spec = (
                spec._replace(source=resolve_source(spec.source))
                for spec in (rule.mark(), rule.parent_mark())
            )
            members = self.families.setdefault(parent_spec, [parent_spec])
            if rule_spec not in members:
                members.append(rule_spec)
            self.formulas_of[rule_spec].append(rule.failures)
            indices = (
                list(self.families).index(parent_spec),
                members.index(rule_spec),
                self.formulas.index(rule.failures),
            )
            entries.append(
                (rule_index, rule.model, rule.column, rule.label or rule.name, *indices)
            )
        self.catalogue = create_literal_df(
            resolve_source(rules[0].mark().source).sparkSession,
            entries,
            "number int, model string, column_name string, rule string, family int, member int, formula int",
        )

    def failing(self) -> DataFrame:
        """Return each failing `value` with its row count (`marks`), `failures` and the rule's catalogue entry."""
        member_indices = range(max(map(len, self.families.values())))
        counts_sql = ", ".join(
            f"sum(IF(member = {member}, marks, 0))" for member in member_indices
        )
        when_clauses = " ".join(
            f"WHEN {index} THEN {formula}"
            for index, formula in enumerate(self.formulas)
        )
        return (
            self._marked_values()
            .groupBy("family", "value")
            .agg(F.expr(f"array({counts_sql}) AS counts"))
            .selectExpr(
                "family",
                "value",
                "counts[0] > 0 AS has_parent",
                "posexplode(counts) AS (member, marks)",
            )
            .filter("marks > 0")
            .join(F.broadcast(self.catalogue), ["family", "member"])
            .withColumn("failures", F.expr(f"CASE formula {when_clauses} END"))
            .filter("failures > 0")
        )

    def _marked_values(self) -> DataFrame:
        specs_by_source = defaultdict(list)
        for family, members in enumerate(self.families.values()):
            for member, spec in enumerate(members):
                specs_by_source[spec.source].append(
                    (f"{family} AS family, {member} AS member", spec, len(members) == 1)
                )
        return union_all(
            self._scan(df, specs) for df, specs in specs_by_source.items()
        ).filter("family IS NOT NULL")

    def _scan(
        self, df: DataFrame, specs: Sequence[tuple[str, CountSpec, bool]]
    ) -> DataFrame:
        """Scan one model and return the values matched by its count specs.

        Each entry in `specs` holds a SQL tag with the family and member indices, the spec, and whether it is
        the only spec in its family.
        """

        def build_struct_expr(condition: str, tag: str, value: str, count: str) -> str:
            return f"CASE WHEN {condition} THEN struct({tag}, CAST({value} AS string) AS value, {count} AS marks) END"

        keyed_specs = [
            (tag, spec, is_standalone)
            for tag, spec, is_standalone in specs
            if spec.value != "NULL"
        ]
        if [is_standalone for *_, is_standalone in keyed_specs] != [True]:
            struct_exprs = [
                build_struct_expr(spec.condition, tag, spec.value, "1L")
                for tag, spec, _ in specs
            ]
            return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        (key_tag, key_spec, _), unkeyed_specs = keyed_specs[0], [
            (tag, spec) for tag, spec, _ in specs if spec.value == "NULL"
        ]
        counts_df = df.groupBy(
            F.expr(f"CAST({key_spec.value} AS string) AS value")
        ).agg(
            F.expr(f"count_if({key_spec.condition}) AS marks"),
            *[
                F.expr(f"count_if({spec.condition}) AS marks_{index}")
                for index, (_, spec) in enumerate(unkeyed_specs)
            ],
        )
        failure_condition = " OR ".join(
            f"({formula}) > 0" for formula in self.formulas_of[key_spec]
        )
        struct_exprs = [
            build_struct_expr(
                f"marks > 0 AND ({failure_condition})", key_tag, "value", "marks"
            )
        ]
        for index, (tag, _) in enumerate(unkeyed_specs):
            struct_exprs.append(
                build_struct_expr(f"marks_{index} > 0", tag, "NULL", f"marks_{index}")
            )
        return counts_df.withColumn("has_parent", F.lit(True)).selectExpr(
            f"inline(array({', '.join(struct_exprs)}))"
        )


def run_checks(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one `(model, column_name, rule, failures)` row per rule, including rules that pass."""
    evaluation = _RuleEvaluation(models, rules)
    rule_columns = ("number", "model", "column_name", "rule")
    failures = evaluation.failing().select(*rule_columns, "failures")
    return sum_by_key(
        [evaluation.catalogue.select(*rule_columns), failures], *rule_columns
    ).drop("number")


def find_failing_values(
    models: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return each `value` that violates a rule, cast to string, with its `row_count`."""
    violations = _RuleEvaluation(models, rules).failing()
    return violations.selectExpr(
        "model", "column_name", "rule", "value", "marks AS row_count"
    )
