"""Token-list helpers: tagger output, tag lists, token post-processing.

``use_text`` holds the tagger output of a video, either as JSON
(``[["token", "label", 0.9], ...]``) or as a Python-style list of tuples
(``[('token', 'label', 0.9), ...]``).  Both decode to
``ARRAY<STRUCT<token STRING, label STRING, score DOUBLE>>``; text that is neither
(truncated, junk) decodes to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipstat.functions.literals import text_array
from clipstat.functions.text import HANGUL, blank_tokens, hashtags

ENTITY_TYPE = "array<struct<token:string,label:string,score:double>>"

# Python writes a text in double quotes if it holds a single one.
_QUOTED = r"""(?:'[^'\\]*'|"[^"\\]*")"""
_NUMBER = r"(-?[0-9]+(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?)"
_ENTRY = r"[\(\[]\s*(" + _QUOTED + r")\s*,\s*(" + _QUOTED + r")\s*,\s*" + _NUMBER + r"\s*,?\s*[\)\]]"
_LITERAL_LIST = r"^\s*\[\s*(?:" + _ENTRY + r"(?:\s*,\s*" + _ENTRY + r")*\s*,?)?\s*\]\s*$"


def _entity(token: Column, label: Column, score: Column) -> Column:
    return F.struct(token.alias("token"), label.alias("label"),
                    score.cast("double").alias("score"))


def decode_entities(col: Column) -> Column:
    """Decode tagger output text into (token, label, score) entries; null if undecodable."""
    as_json = F.from_json(col, "array<array<string>>")
    from_json = F.transform(as_json, lambda e: _entity(F.get(e, 0), F.get(e, 1), F.get(e, 2)))
    toks = F.regexp_extract_all(col, F.lit(_ENTRY), 1)
    labs = F.regexp_extract_all(col, F.lit(_ENTRY), 2)
    scores = F.regexp_extract_all(col, F.lit(_ENTRY), 3)
    bare = lambda quoted: F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    from_literal = F.transform(
        toks, lambda t, i: _entity(bare(t), bare(F.get(labs, i)), F.get(scores, i)))
    return (F.when(as_json.isNotNull(), from_json)
            .when(col.rlike(_LITERAL_LIST), from_literal)
            .otherwise(F.lit(None).cast(ENTITY_TYPE)))


def entity_tokens(col: Column) -> Column:
    """Tokens (first elements) of decoded tagger output, trimmed and upper-cased,
    blanks dropped; undecodable text gives []."""
    ents = F.coalesce(decode_entities(col), F.array().cast(ENTITY_TYPE))
    toks = F.transform(ents, lambda e: F.upper(F.trim(e["token"])))
    return F.filter(toks, lambda t: t.isNotNull() & (t != ""))


def parse_tag_list(col: Column) -> Column:
    """Loose tag list -> array: brackets and quotes removed, split on commas, items
    trimmed, empty items dropped; null gives []."""
    s = F.regexp_replace(F.coalesce(col, F.lit("")), r"[\[\]'\"]", "")
    return F.filter(F.transform(F.split(s, ","), lambda x: F.trim(x)), lambda x: x != "")


def tags_to_hashtags(col: Column) -> Column:
    """'#tag' string of a tag list, one-character tags dropped; '' when none."""
    items = F.filter(parse_tag_list(col), lambda x: F.length(x) != 1)
    return F.array_join(F.transform(items, lambda x: F.concat(F.lit("#"), x)), " ")


def strip_first_particle(tok: Column, particles: Sequence[str]) -> Column:
    """Strip the first particle, in list order, that ``tok`` ends with, when at least
    two characters remain; the first listed particle wins, not the longest."""
    if not particles:
        return tok
    plist = text_array(list(particles))
    first = F.get(F.filter(plist, lambda p: tok.endswith(p)), 0)
    rest = F.length(tok) - F.length(first)
    return F.when(first.isNotNull() & (rest >= 2), tok.substr(F.lit(1), rest)).otherwise(tok)


def _not_in(tok_upper: Column, terms: Sequence[str]) -> Column:
    if not terms:
        return F.lit(True)
    return ~F.array_contains(text_array([t.upper() for t in terms]), tok_upper)


def non_digit_len(tok: Column) -> Column:
    return F.length(F.regexp_replace(tok, "[0-9]", ""))


def starts_korean_or_latin(tok: Column) -> Column:
    return tok.rlike(f"^[{HANGUL}a-zA-Z]")


def post_process_tokens(text: Column, stopwords: Sequence[str], particles: Sequence[str]) -> Column:
    """Title tokens normalised for keyword use (order kept, repeats kept).

    Per blank-separated token: characters other than letters, digits and Hangul
    removed; dropped when a stopword, when fewer than two non-digit characters
    remain, when it does not start with a Hangul syllable or Latin letter, or when
    it is 'part'/'ep' followed by digits; then the first matching particle is
    stripped and the token upper-cased.
    """
    cleaned = F.transform(blank_tokens(text), lambda t: F.regexp_replace(t, r"[^\p{L}\p{Nd}]", ""))
    kept = F.filter(cleaned, lambda t: _not_in(F.upper(t), stopwords)
                    & (non_digit_len(t) >= 2)
                    & starts_korean_or_latin(t)
                    & ~t.rlike("(?i)^(part|ep)[0-9]+"))
    return F.transform(kept, lambda t: F.upper(strip_first_particle(t, particles)))


def corpus_tokens(tokens: Column, stopwords: Sequence[str], particles: Sequence[str],
                  max_len: int = 10) -> Column:
    """List form of the post-processing used for word-vector corpora.

    Tokens are trimmed, characters other than letters, digits and blanks removed,
    stopwords dropped, tokens with fewer than two non-digit characters or not
    starting with Hangul/Latin dropped, the first matching particle stripped,
    tokens of ``max_len`` or more characters dropped, upper-cased and de-duplicated
    keeping the first occurrence.
    """
    cleaned = F.transform(tokens, lambda t: F.regexp_replace(F.trim(t), r"[^\p{L}\p{Nd}\s]", ""))
    kept = F.filter(cleaned, lambda t: _not_in(F.upper(F.trim(t)), stopwords)
                    & (non_digit_len(t) >= 2) & starts_korean_or_latin(t))
    stripped = F.transform(kept, lambda t: strip_first_particle(t, particles))
    short = F.filter(stripped, lambda t: F.length(t) < max_len)
    return F.array_distinct(F.transform(short, lambda t: F.upper(t)))


def filter_entities(entities: Column, stopwords: Sequence[str], min_score: float = 0.5,
                    max_len: int = 10) -> Column:
    """Upper-cased tokens of entities with score >= ``min_score``, trimmed length in
    1..``max_len`` and not a stopword; order and repeats kept; null stays null."""
    kept = F.filter(entities, lambda e: (e["score"] >= min_score)
                    & (F.length(F.trim(e["token"])) >= 1)
                    & (F.length(F.trim(e["token"])) <= max_len)
                    & _not_in(F.upper(F.trim(e["token"])), stopwords))
    return F.transform(kept, lambda e: F.upper(F.trim(e["token"])))


def merge_tag_tokens(use_text: Column, tags: Column, title: Column, max_len: int = 6) -> Column:
    """Tagger entities, then tag items and title hashtags of at most ``max_len``
    characters labelled 'TAG' / 'HASHTAG' with score 1.0."""
    ents = F.coalesce(decode_entities(use_text), F.array().cast(ENTITY_TYPE))
    tag_items = F.filter(parse_tag_list(tags), lambda x: F.length(x) <= max_len)
    tag_ents = F.transform(tag_items, lambda x: _entity(x, F.lit("TAG"), F.lit(1.0)))
    hash_items = F.filter(hashtags(title), lambda x: (x != "") & (F.length(x) <= max_len))
    hash_ents = F.transform(hash_items, lambda x: _entity(x, F.lit("HASHTAG"), F.lit(1.0)))
    return F.concat(ents, tag_ents, hash_ents)
