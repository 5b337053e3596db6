"""DataFrame operators (``DataFrame -> DataFrame``)."""

from feedsmith.operators.articles import (
    ARTICLE_FIELDS,
    ARTICLE_HEADER,
    MESSAGE_FIELDS,
    article_records,
    is_record,
    parse_articles,
    parse_records,
    reject_reason,
    rejected_lines,
    to_messages,
)

__all__ = [
    "ARTICLE_FIELDS",
    "ARTICLE_HEADER",
    "MESSAGE_FIELDS",
    "article_records",
    "is_record",
    "parse_articles",
    "parse_records",
    "reject_reason",
    "rejected_lines",
    "to_messages",
]
