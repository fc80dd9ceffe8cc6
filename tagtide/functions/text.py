"""Column expressions for splitting comment text into words and sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the word tokenizer turns into spaces: " # $ % & ( ) * + - / : < = > @ [ \ ] ^ _ ` { | } ~
# tab and line feed. The marks ! , . ; ? ' stay inside words.
FILTER_CHARS = '"#$%&()*+-/:<=>@[\\]^_`{|}~\t\n'

# A sentence boundary: a run of . ! ? followed by any run of spaces, tabs and line feeds.
SENTENCE_BOUNDARY = "[.!?]+[ \\t\\n]*"

# Clause connectors: punctuation marks and the conjunctions a clause unit is cut at.
# Coordinating and subordinating conjunctions, plus "however".
CONNECTOR_WORDS = ["and", "but", "or", "nor", "yet", "so", "because", "although", "though", "while", "whereas", "unless",
                   "however"]
CONNECTOR_PUNCTUATION = ".,;:!?"


def tokenize(text: Column | str) -> Column:
    """Lower-case word tokens: filter characters become spaces, split on spaces, empties dropped.

    Null text gives an empty array.
    """
    c = F.col(text) if isinstance(text, str) else text
    cleaned = F.translate(F.lower(F.coalesce(c, F.lit(""))), FILTER_CHARS, " " * len(FILTER_CHARS))
    return F.filter(F.split(cleaned, " "), lambda x: x != F.lit(""))


def split_sentences(text: Column | str) -> Column:
    """Sentences of a text, empty pieces dropped; null text gives null (no sentences)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(c, SENTENCE_BOUNDARY), lambda x: x != F.lit(""))


def connector_pattern() -> str:
    """Regex matching one connector: a punctuation run or a conjunction as a whole word."""
    words = "|".join(CONNECTOR_WORDS)
    punct = "".join("\\" + ch for ch in CONNECTOR_PUNCTUATION)
    return f"(?i)[{punct}]+|\\b(?:{words})\\b"


def split_connectors(text: Column | str) -> Column:
    """Clause units: cut at punctuation and conjunctions, connectors dropped, pieces stripped."""
    from tagtide.functions.tags import strip_ws

    c = F.col(text) if isinstance(text, str) else text
    pieces = F.transform(F.split(c, connector_pattern()), strip_ws)
    return F.filter(pieces, lambda x: x != F.lit(""))
