"""Test chat formatting with round trips and against a reference state machine. All turns are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tillbook.llm.chat import ASSISTANT_TEMPLATE, Template, format_conversations

CHATML_TEMPLATE = Template(
    ASSISTANT_TEMPLATE.roles,
    turn_start="<|im_start|>",
    label_end="\n",
    turn_end="<|im_end|>\n",
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def compute_expected_digests(turns):
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    serialized_turns = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return {
        "n_turns": len(turns),
        "turns_sha256": hashlib.sha256(serialized_turns.encode()).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
    }


def test_formats_segments_and_sets_loss_flags(spark):
    row = format_conversations(
        make_turns_df(
            spark, [(1, 5, "assistant", r"\### </turn>"), (1, 2, "user", "Hi")]
        )
    ).first()
    assert row.formatted == "### User: Hi</turn>\n### Assistant: \\0\\1 \\2</turn>\n"
    assert [segment.loss for segment in row.segments] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert row.violations == 0


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_state_machine_validates_role_order_for_any_part_size(spark, turns_per_part):
    roles = ["system", "user", "assistant", "tool", "x"]
    role_sequences = [
        seq for length in range(1, 6) for seq in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, "text")
        for conv_id, seq in enumerate(role_sequences)
        for turn, role in enumerate(seq)
    ]
    parts_df = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    totals_df = parts_df.groupBy("conv_id").agg(
        F.sum("violations").alias("n"), F.max("n_turns").alias("most")
    )
    totals = collect_by_id(totals_df, "conv_id")
    for conv_id, seq in enumerate(role_sequences):
        assert (totals[conv_id]["n"] == 0) == bool(
            re.fullmatch("s?(ua(t+a)*)+", "".join(role[0] for role in seq))
        )
        assert totals[conv_id]["most"] <= turns_per_part


@pytest.mark.parametrize(
    "markers",
    [
        {"turn_end": "\n"},
        {"turn_end": "--"},
        {"turn_start": "\\begin"},
        {"label_end": "s"},
    ],
)
def test_rejects_template_with_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        Template(ASSISTANT_TEMPLATE.roles, **markers)
