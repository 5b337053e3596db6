"""String functions: points tokens, body shortening, line terminators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A points token: the leftmost run of ASCII digits directly followed by a
# lower-case "pts"; the match keeps its suffix ("10pts").
POINTS_PATTERN = "([0-9]+pts)"

# Article bodies longer than this many characters are cut and get the suffix.
BODY_LIMIT = 500
BODY_SUFFIX = ".."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_token(c: Column | str, pattern: str = POINTS_PATTERN, group: int = 0) -> Column:
    """First match of ``pattern`` in ``c``: "" when nothing matches, null stays null.

    Matching is leftmost, case-sensitive and unanchored, so ``7.5pts`` gives
    ``5pts``, ``-3pts`` gives ``3pts`` and ``10 pts`` gives "".
    """
    return F.regexp_extract(_col(c), pattern, group)


def truncate_text(c: Column | str, limit: int = BODY_LIMIT, suffix: str = BODY_SUFFIX) -> Column:
    """Cut text longer than ``limit`` characters (code points) and append ``suffix``.

    Text of at most ``limit`` characters is unchanged, so applying the
    function twice gives the same result as applying it once.
    """
    c = _col(c)
    return F.when(
        F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit(suffix))
    ).otherwise(c)


def strip_terminator(c: Column | str) -> Column:
    """Drop one final carriage return: in CRLF files it is part of the terminator."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def glob_to_regex(glob: str) -> str:
    """Java regex for a file-name glob with ``*``, ``?``, ``[...]`` and ``{a,b}`` (case-sensitive)."""
    out = []
    literal = []

    def flush():
        if literal:
            out.append("\\Q" + "".join(literal).replace("\\E", "\\E\\\\E\\Q") + "\\E")
            literal.clear()

    i = depth = 0
    while i < len(glob):
        ch = glob[i]
        end = glob.find("]", i + 1) if ch == "[" else -1
        if ch == "{" or depth and ch in ",}":
            flush()
            out.append({"{": "(?:", ",": "|", "}": ")"}[ch])
            depth += {"{": 1, ",": 0, "}": -1}[ch]
            i += 1
            continue
        if ch in "*?" or end > 0:
            flush()
            if ch == "*":
                out.append(".*")
            elif ch == "?":
                out.append(".")
            else:
                body = glob[i + 1:end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            literal.append(ch)
        i += 1
    flush()
    return "^" + "".join(out) + "$"


def glob_prefix(glob: str) -> str:
    """The literal text before the first wildcard of a glob (``articles*.csv`` -> ``articles``)."""
    for i, ch in enumerate(glob):
        if ch in "*?[{\\":
            return glob[:i]
    return glob
