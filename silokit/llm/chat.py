"""Chat formatting from a declarative template.

A finite-state machine over the roles tells whether the turns of a conversation follow each other
as the template allows. Each turn becomes three segments: its opening with the role, its text, and
its end; only texts of the template's trained roles count towards the loss. Control strings are
escaped where they stand inside a text, and ``parse`` takes the escapes back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers of a turn, the roles whose texts are trained on, and the allowed order of roles."""

    open: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    #: For each state (the last role, or "start") the roles that may follow it.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: States in which a conversation may end.
    ends: tuple[str, ...] = ("assistant",)
    #: Control strings of other common formats, which texts must not carry either.
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def inside_controls(self, found: str) -> str:
        """Pattern of ``found`` right after the first character of a control string, which may have
        backslashes there."""
        return "|".join(f"(?<={re.escape(s[0])}){found}(?=\\\\*{re.escape(s[1:])})"
                        for s in (self.open, self.middle, self.close, *self.foreign))


CHAT = Template()


def escape(text: Column, template: Template = CHAT) -> Column:
    """A backslash put into every control string, also into those that have some already."""
    return F.regexp_replace(text, template.inside_controls(""), r"\\")


def unescape(text: Column, template: Template = CHAT) -> Column:
    """The text as it was before ``escape``."""
    return F.regexp_replace(text, template.inside_controls(r"\\"), "")


def _next_state(template: Template, state: Column, role: Column) -> Column:
    step = F.lit("invalid")
    for last, roles in template.follows.items():
        step = F.when((state == last) & role.isin(*roles), role).otherwise(step)
    return step


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per ``conv_id`` from rows (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``formatted``, ``segments`` (text, trained) that make it up, and ``valid``, the
    verdict on the order of the roles; invalid conversations are formatted too. Turns are taken by
    number, then role and text. Null roles and texts are empty, rows without a ``conv_id`` form one
    conversation, and repeated rows are repeated turns. Other columns are left out.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    convs = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
    plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("trained"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        plain(F.concat(F.lit(template.open), escape(t["role"], template), F.lit(template.middle))),
        F.struct(escape(t["text"], template).alias("text"), t["role"].isin(*template.trained).alias("trained")),
        plain(F.lit(template.close)))))
    valid = F.aggregate("turns", F.lit("start"), lambda state, t: _next_state(template, state, t["role"]),
                        lambda state: state.isin(*template.ends))
    return (convs.select("conv_id", segments.alias("segments"), valid.alias("valid"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def parse(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turns = F.split(formatted, re.escape(template.close))
    def turn(part: Column) -> Column:
        sides = F.split(F.substring(part, len(template.open) + 1, 2 ** 31 - 1), re.escape(template.middle))
        return F.struct(unescape(sides[0], template).alias("role"), unescape(sides[1], template).alias("text"))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def read_back(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Lengths and SHA-256 digests of the turns and of the trained text, from the formatted output."""
    turns = F.transform(parse(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"], template))
    return (formatted.withColumns({"read_turns": turns, "trained_text": F.array_join(trained, "")})
            .select("conv_id", F.size("read_turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("read_turns", ""), 256).alias("turns_sha256"),
                    F.length("trained_text").cast("long").alias("loss_chars"),
                    F.sha2("trained_text", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
