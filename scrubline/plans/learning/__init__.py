"""Model-based imputation, trained on known values and validated on a holdout set."""

from scrubline.plans.learning.ledger import ledger_learn_ambiguous_item
from scrubline.plans.learning.postings import (
    postings_learn_role,
    postings_learn_salary,
    postings_learn_sector,
)

__all__ = [
    "ledger_learn_ambiguous_item",
    "postings_learn_role",
    "postings_learn_salary",
    "postings_learn_sector",
]
