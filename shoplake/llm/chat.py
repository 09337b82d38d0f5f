"""Format conversations for training with a compiled chat template, and read them back."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.templates import compile_template, unescape

#: Each turn names its role, then its text.  Only what the assistant says is to be learned.
TEMPLATE = (
    "{% for message in messages %}<|start|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: (conv_id, formatted, learned), from rows of (conv_id, turn, role, text).

    ``learned`` lists the (start, stop) characters that the loss covers.  Turns follow their number; rows
    with the same number are ordered by role, then text.  Repeated rows are repeated turns.  A NULL role or text
    is written as an empty one, and NULL is a conversation id like any other.  Other columns are ignored.
    A conversation becomes one row, so each must fit a task's memory, like a document.
    """
    compile_template(template)  # a mistake shows here, not in a task

    @F.pandas_udf("formatted string, learned array<struct<start:int,stop:int>>")
    def render(conversations: pd.Series) -> pd.DataFrame:
        write = compile_template(template)
        rows = [write(messages=list(messages)) for messages in conversations]
        learned = [[{"start": a, "stop": b} for a, b in marked] for _, marked in rows]
        return pd.DataFrame({"formatted": [text for text, _ in rows], "learned": learned})

    messages = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    conversations = turns.groupBy("conv_id").agg(messages.alias("_messages"))
    return conversations.select("conv_id", render("_messages").alias("_r")).select("conv_id", "_r.*")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their formatted text: (conv_id, turns, learned_text, formatted).

    ``turns`` lists role and text of each turn, and ``learned_text`` joins all text that the loss covers, both as
    they were before formatting.  For output of the default template.
    """

    @F.pandas_udf("turns array<struct<role:string,text:string>>, learned_text string")
    def read(texts: pd.Series, learned: pd.Series) -> pd.DataFrame:
        turns = [[{"role": unescape(a), "text": unescape(b)} for a, b in _TURN.findall(text)] for text in texts]
        spans = [
            "".join(unescape(text[span["start"] : span["stop"]]) for span in marked)
            for text, marked in zip(texts, learned)
        ]
        return pd.DataFrame({"turns": turns, "learned_text": spans})

    return formatted.withColumn("_r", read("formatted", "learned")).select("conv_id", "_r.*", "formatted")
