"""Extract text from chat messages and parse kill lines.

A kill line names the killer and then the victim::

    :crossed_swords: `18:17` <emoji> `[Clan]`**Nick** matou <emoji> `[Clan]`**Nick**
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

KILL_MARKER = ":crossed_swords:"
# Unicode whitespace plus the four separator control characters.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]++"

_CAPTURE_GROUPS = ("hora", "cla_kill", "nick_kill", "cla_death", "nick_death")
_EMOJI_TOKEN_PATTERN = rf"<[^>]++>{WHITESPACE_PATTERN}"


def _build_kill_pattern(time_quantifier: str, tokens: str, min_tokens: str) -> str:
    """Build a Java regex for a line's leftmost kill that tries each opening bracket at most twice.

    If the rest of a line fails to match after one bracket, it also fails after every later one.
    Backtracking is therefore limited to the first match that reaches a bracket and the first that
    does so with the minimum number of tokens. The latter can end earlier, since it may lie inside
    one of the former's tokens.
    """

    def match_until_clan(prefix: str, separator: str) -> str:
        branches = (
            rf"(?>{prefix}(?={separator}{emojis}`\[))"
            for emojis in (tokens, min_tokens)
        )
        return "|".join(branches)

    def match_time(time_pattern: str) -> str:
        return f"{WHITESPACE_PATTERN}(?:`{time_pattern}`{WHITESPACE_PATTERN}){time_quantifier}"

    hh_mm = r"\d\d:\d\d"
    verb = rf"\*\*{WHITESPACE_PATTERN}matou{WHITESPACE_PATTERN}"
    clan = rf"{tokens}`\[(?>(.+?)\]`\*\*)"
    header = f"(?:{match_until_clan(f'.*?{KILL_MARKER}', match_time(hh_mm))}){match_time(f'({hh_mm})')}"
    return (
        rf"\A(?sU){header}{clan}({match_until_clan('.+?', verb)}){verb}{clan}(.+?)\*\*"
    )


class Grammar(Enum):
    """Supported kill line formats. Every line that matches ``STRICT`` also matches ``DEFAULT``.

    ``DEFAULT`` makes the time optional and allows any number of emoji tokens, which covers text
    and embed posts. ``STRICT`` requires the time and exactly one token per player.
    """

    DEFAULT = _build_kill_pattern("{0,1}", f"(?:{_EMOJI_TOKEN_PATTERN})*+", "")
    STRICT = _build_kill_pattern("{1}", _EMOJI_TOKEN_PATTERN, _EMOJI_TOKEN_PATTERN)

    def matches(self, line: Column) -> Column:
        """Return whether the line contains a kill at any position."""
        return line.rlike(self.value)


def build_message_text(content: Column, embeds: Column) -> Column:
    """Concatenate a message's content with each embed's title, description and fields."""

    def format_field(field: Column) -> Column:
        name, value = (F.coalesce(field[key], F.lit("")) for key in ("name", "value"))
        return F.when(field.isNotNull(), F.concat_ws(" ", name, value))

    def format_embed(embed: Column) -> Column:
        heading = _null_if_empty(embed["title"]), _null_if_empty(embed["description"])
        return F.concat_ws("\n", *heading, F.transform(embed["fields"], format_field))

    embed_texts = F.array_remove(F.transform(embeds, format_embed), "")
    return F.concat_ws("\n", _null_if_empty(content), embed_texts)


def lines_of(text: Column) -> Column:
    """Split text on runs of CR and LF, preserving an empty first or last line."""
    # Fast path: most texts have only single LFs, and a single-character split needs no regex.
    needs_regex = text.contains("\r") | text.contains("\n\n")
    return F.when(needs_regex, F.split(text, r"[\r\n]+")).otherwise(F.split(text, "\n"))


def kills_in(text: Column, grammar: Grammar = Grammar.DEFAULT) -> Column:
    """Extract each line's leftmost kill into an array of structs; ``hora`` is null if absent."""
    # Lines contain no LF, so replacing a match with its LF-separated groups extracts all five
    # captures in one regex pass. Element 0 is empty; non-matching lines yield a single element.
    replacement = (
        "".join(f"\n${index}" for index in range(1, len(_CAPTURE_GROUPS) + 1)) + "\n"
    )

    def extract_groups(line: Column) -> Column:
        return F.split(F.regexp_replace(line, grammar.value, replacement), "\n")

    def build_kill(groups: Column, line_no: Column) -> Column:
        captures = (
            _null_if_empty(F.get(groups, index)).alias(name)
            for index, name in enumerate(_CAPTURE_GROUPS, start=1)
        )
        return F.when(F.size(groups) > 1, F.struct(line_no.alias("line_no"), *captures))

    return F.filter(
        F.transform(F.transform(lines_of(text), extract_groups), build_kill),
        F.isnotnull,
    )


def line_kind(line: Column) -> Column:
    """Classify a line as ``strict``, ``default``, ``near_miss``, ``empty`` or ``other``.

    A near miss contains the kill marker but matches neither grammar.
    """
    return (
        F.when(line == "", "empty")
        .when(~line.contains(KILL_MARKER), "other")
        .when(Grammar.STRICT.matches(line), "strict")
        .when(Grammar.DEFAULT.matches(line), "default")
        .otherwise("near_miss")
    )


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)
