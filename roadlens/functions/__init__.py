"""Column expressions shared by the operators and jobs."""

from roadlens.functions.exact import exceeds, exact_decimal
from roadlens.functions.text import WHITESPACE_RUN, tokens, words

__all__ = [
    "exceeds", "exact_decimal",
     "WHITESPACE_RUN", "tokens", "words",
]
