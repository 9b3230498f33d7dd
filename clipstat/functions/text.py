"""Text cleaning helpers for titles, descriptions and tags.

Every helper maps Columns to a Column with built-in expressions, so it runs inside
whole-stage code generation.  Java regular expressions treat ``\\w`` and ``\\s`` as
ASCII unless ``(?U)`` is given; the patterns below spell the intended classes out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hangul syllables block, U+AC00 .. U+D7A3.
HANGUL = "가-힣"

# E-mail addresses and http(s) URLs (neither runs into Hangul) removed before script tests.
EMAIL_PATTERN = r"\w[\w.%+-]*@\w+(?:[.-]\w+)*"
URL_PATTERN = rf"(?i)https?://[^\s{HANGUL}]+"

# Emoji blocks replaced by a blank: emoticons, symbols and pictographs, transport and
# map symbols, supplemental symbols and pictographs, miscellaneous symbols and
# dingbats, regional indicators.
EMOJI_CLASS = ("[\\x{1F600}-\\x{1F64F}\\x{1F300}-\\x{1F5FF}\\x{1F680}-\\x{1F6FF}"
               "\\x{1F900}-\\x{1F9FF}\\x{2600}-\\x{27BF}\\x{1F1E0}-\\x{1F1FF}]+")

# Control characters removed before mirroring (tab, newline, CR, VT, FF are kept).
CONTROL_CLASS = "[\\x00-\\x08\\x0E-\\x1F\\x7F]"

# Full-width forms U+FF01..U+FF5E fold to ASCII U+0021..U+007E (offset 0xFEE0);
# the ideographic space U+3000 folds to a blank.
_FULLWIDTH_FROM = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_FULLWIDTH_TO = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " "


def squeeze_blanks(col: Column) -> Column:
    """Runs of white space (Unicode) to one blank, then trimmed."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def clean_special(col: Column, skip_tokens: int = 0) -> Column:
    """Keep ASCII letters, digits, Hangul syllables and white space; every other
    character becomes a blank; blanks squeezed; null gives ''.  ``skip_tokens`` drops
    that many leading blank-separated tokens."""
    s = F.regexp_replace(F.coalesce(col, F.lit("")), f"(?U)[^a-zA-Z0-9{HANGUL}\\s]", " ")
    s = squeeze_blanks(s)
    if skip_tokens:
        s = F.array_join(F.slice(F.split(s, " "), skip_tokens + 1, 1 << 30), " ")
    return s


def hashtags(*cols: Column) -> Column:
    """Hashtags of the given texts in order: every '#' followed by a possibly empty
    run of ASCII letters, digits and Hangul.  Null texts contribute nothing."""
    parts = [F.coalesce(F.regexp_extract_all(c, F.lit(f"#([0-9a-zA-Z{HANGUL}]*)"), 1),
                        F.array().cast("array<string>")) for c in cols]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def strip_brackets(col: Column) -> Column:
    """Remove '(...)' and '[...]' spans (shortest), '【' .. last '】' spans that do not
    cross a ']', bold tags, and turn non-breaking spaces into blanks; trimmed."""
    s = F.regexp_replace(col, r"\([^)]*\)", "")
    s = F.regexp_replace(s, r"\[[^\]]*\]", "")
    s = F.regexp_replace(s, "【[^\\]]*】", "")
    s = F.regexp_replace(s, "</?b>", "")
    s = F.regexp_replace(s, " ", " ")
    return F.trim(s)


def remove_mail_url_punct(col: Column) -> Column:
    """Text with e-mail addresses and URLs removed and punctuation turned to blanks."""
    s = F.regexp_replace(col, EMAIL_PATTERN, "")
    s = F.regexp_replace(s, URL_PATTERN, " ")
    return F.regexp_replace(s, r"\p{P}", " ")


def has_hangul(col: Column) -> Column:
    """True when the text, without e-mail, URL and punctuation, holds a Hangul syllable."""
    return F.coalesce(remove_mail_url_punct(col).rlike(f"[{HANGUL}]"), F.lit(False))


def latin_only(col: Column) -> Column:
    s = remove_mail_url_punct(col)
    return F.coalesce(~s.rlike(f"[{HANGUL}]") & s.rlike("[a-zA-Z]"), F.lit(False))


def hangul_only(col: Column) -> Column:
    s = remove_mail_url_punct(col)
    return F.coalesce(s.rlike(f"(?U)^[\\s{HANGUL}]*[{HANGUL}][\\s{HANGUL}]*$"), F.lit(False))


def fullwidth_to_ascii(col: Column) -> Column:
    """Fold full-width Latin letters, digits and punctuation to ASCII; idempotent."""
    return F.translate(col, _FULLWIDTH_FROM, _FULLWIDTH_TO)


def strip_emoji(col: Column) -> Column:
    """Each run of emoji becomes one blank."""
    return F.regexp_replace(col, EMOJI_CLASS, " ")


def strip_control(col: Column) -> Column:
    """Remove control characters (tab, newline and CR kept); null becomes ''."""
    return F.regexp_replace(F.coalesce(col, F.lit("")), CONTROL_CLASS, "")


def truncate_words(col: Column, limit: int = 384) -> Column:
    """Cut to ``limit`` characters without splitting a word: when the character after
    the cut is not a blank, the trailing partial word and its blank are removed."""
    cut = F.substring(col, 1, limit)
    next_char = F.substring(col, limit + 1, 1)
    trimmed = F.when(cut.contains(" "), F.regexp_replace(cut, " [^ ]*$", "")).otherwise(cut)
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(F.length(col) <= limit, col)
            .when(next_char == " ", cut)
            .otherwise(trimmed))


def blank_tokens(col: Column) -> Column:
    """Blank-separated tokens with empty items dropped; null text gives []."""
    parts = F.split(F.coalesce(col, F.lit("")), r"(?U)\s+")
    return F.filter(parts, lambda t: t != "")


def upper_blank_tokens(col: Column) -> Column:
    return blank_tokens(F.upper(col))


def word_runs(col: Column) -> Column:
    """Maximal runs of two or more Unicode letters or digits, lower-cased."""
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{Nd}]{2,}"), 0),
                      F.array().cast("array<string>"))


def letters_digits_blank(col: Column) -> Column:
    """Characters other than letters, digits and blanks turned to blanks."""
    return F.regexp_replace(col, r"[^\p{L}\p{Nd}\s]", " ")


def title_rule_tokens(col: Column) -> Column:
    """Upper-cased title, non letters/digits/blanks to blanks, split on blanks."""
    return blank_tokens(letters_digits_blank(F.upper(col)))


def bigrams(col: Column) -> Column:
    """Set of adjacent character pairs of a string (empty for one character)."""
    n = F.length(col)
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda i: F.substring(col, i, 2))
    return F.array_distinct(F.filter(pairs, lambda b: F.length(b) == 2))


def jaccard(a: Column, b: Column) -> Column:
    """|a ∩ b| / |a ∪ b| of two token sets, 0 when the union is empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)
