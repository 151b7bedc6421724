"""Classification metrics derived from a confusion matrix, with loan default as the positive class."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.numeric import coalesce_zero
from riskframe.settings import ErrorCosts

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


@dataclass(frozen=True, eq=False)
class ConfusionMatrix:
    """Confusion matrix columns. When undefined, precision, recall, F1 and accuracy are 0, and FPR and FNR are null."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def of_columns(cls, struct_col: str | None = None) -> ConfusionMatrix:
        """Build a matrix from the tp, fp, fn and tn columns, or from those fields of a struct column."""
        return cls(
            *(
                F.col(f"{struct_col}.{cell}" if struct_col else cell)
                for cell in CONFUSION_CELLS
            )
        )

    def for_other_class(self) -> ConfusionMatrix:
        """Return the matrix with repayment as the positive class."""
        return ConfusionMatrix(tp=self.tn, fp=self.fn, fn=self.fp, tn=self.tp)

    def named(self, *metrics: str) -> list[Column]:
        """Return the requested counts or metrics as columns aliased to their names."""
        return [getattr(self, metric).alias(metric) for metric in metrics]

    def cost(self, costs: ErrorCosts) -> Column:
        return self.fn * costs.missed_default + self.fp * costs.false_review

    @property
    def case_count(self) -> Column:
        return self.tp + self.fp + self.fn + self.tn

    @property
    def flagged_count(self) -> Column:
        return self.tp + self.fp

    @property
    def support(self) -> Column:
        return self.tp + self.fn

    @property
    def accuracy(self) -> Column:
        return coalesce_zero(F.try_divide(self.tp + self.tn, self.case_count))

    @property
    def precision(self) -> Column:
        return coalesce_zero(F.try_divide(self.tp, self.flagged_count))

    @property
    def recall(self) -> Column:
        return coalesce_zero(F.try_divide(self.tp, self.support))

    @property
    def f1(self) -> Column:
        # Use a single division of integer counts so rounding errors cannot break ties between equal F1 scores.
        return coalesce_zero(F.try_divide(self.tp * 2, self.tp * 2 + self.fp + self.fn))

    @property
    def flagged_rate(self) -> Column:
        return F.try_divide(self.flagged_count, self.case_count)

    @property
    def default_rate(self) -> Column:
        return F.try_divide(self.support, self.case_count)

    @property
    def false_positive_rate(self) -> Column:
        return F.try_divide(self.fp, self.fp + self.tn)

    @property
    def false_negative_rate(self) -> Column:
        return F.try_divide(self.fn, self.support)
