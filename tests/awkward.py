"""Small tables of edge cases: nulls, ties, duplicates, hot keys, extreme IDs and text that is hard to parse or escape.

All text, chat turns and logs here are synthetic test data, and much of it is deliberately malformed.
"""

import random
from datetime import datetime, timedelta

from tests.helpers import TASK

TYPES = ["time", "person_name", "company_name", "org_name", "location", "product_name"]
NAMES = [
    "甲",
    "甲乙",
    "甲乙丙",
    "乙丙",
    "丙丁",
    "ab",
    "aba",
    "b",
    "12:30",
    "\U00020bb7\U0001f600",
    "\ufeffx",
    "ｚｚ",
]
NOISE = [
    *[
        "",
        " ",
        "，",
        "。",
        "2024",
        "x",
        "None",
        "assistant",
        "\nassistant\n",
        "<|im_end|>",
        "<tool_call>",
    ],
    *[
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\u3000",
        "\u2028",
        "\u200b",
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "#",
        "$1",
    ],
    *[
        "{",
        "}",
        "{{",
        "}}",
        ":",
        "：",
        "{time:1}",
        "{{time:",
        "{{:x}}",
        "{{时间：今天}}",
        "{{a:x {{b:y}} z}}",
    ],
]
LONG_INSTRUCTIONS = [
    "i" * 500,
    "a\n" + "i" * 498,
    "a\r\n" + "i" * 499,
    "\n" + "i" * 500,
    "\U0001f600" * 501,
    "i" * 400 + "\ni" * 60,
]
MALFORMED_ENTITIES = [
    None,
    {"entity": "甲"},
    {"type": "time"},
    {"type": "time:12", "entity": "30"},
]
MODELS = ["a", "A", "", "007", "org/name=1 %41+", "模型", "__HIVE_DEFAULT_PARTITION__"]
SHARDS = ["train-0", "train-1", "Train-1", "", "a/b c", "valid-0", "分片"]
SOURCES = [None, "", "feed", "feed", "feed", "Feed", "feed ", "ｚ", "\U0001f600"]
LOSSES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    0.25,
    0.5,
    0.5,
    0.75,
    1.0,
    1.5,
    2.0,
    -1.0,
]
TOKENS = [
    *[
        "",
        "甲",
        "甲乙",
        "甲乙丙丁",
        "乙丙",
        "ab",
        "ba",
        "{{",
        "}}",
        "time",
        "assistant",
        "system",
        "\n\n",
        "实体",
    ],
    *["你是一个专业的中文命名实体识别助手", "请识别以下文本中的", "\U0001f600", "<|im"],
]
SPECIAL_TOKENS = {"<|endoftext|>": 151643, "<|im_start|>": 151644, "<|im_end|>": 151645}
# Daylight saving time starts in North America on this night.
BASE_TIME = datetime(2026, 3, 8, 1, 0)


def generate_tables(seed=0):
    rng = random.Random(seed)
    pick = rng.choice

    def unique_ids(n):
        """Return ``n`` unique IDs, positive and negative, in dense clusters that are far apart."""
        pool = {
            pick([0, 0, 0, 1 << 16, 1 << 40, -(1 << 40), 1 << 61]) + rng.randint(-n, n)
            for _ in range(3 * n)
        }
        return rng.sample(sorted(pool), n)

    def random_annotation():
        label = pick([*TYPES, "time", "time", " time\u3000", "Time", " ", "odd"])
        return "{{" + label + ":" + pick([*NAMES, *NAMES, "", " 甲\n"]) + "}}"

    def random_text(annotation_rate=0.0):
        if rng.random() < 0.12:
            return pick([None, None, ""])
        parts = range(pick([1, 2, 3, 5, 8, 12]))
        return "".join(
            (
                random_annotation()
                if rng.random() < annotation_rate
                else pick(pick([NAMES, NOISE]))
            )
            for _ in parts
        )

    def random_timestamp():
        return BASE_TIME + timedelta(
            minutes=pick([0, 59, 60, 90, 120, 5000]),
            microseconds=pick([0, 0, 1, 999_999]),
        )

    def with_duplicates(rows):
        rows = [
            *rows,
            *rng.choices(rows, k=len(rows) // 8),
            *[rows[0]] * (len(rows) // 2),
        ]
        return rng.sample(rows, len(rows))

    def raw_row(row_id):
        return {
            "row_id": row_id,
            "instruction": pick(
                [random_text(), random_text(), pick(LONG_INSTRUCTIONS)]
            ),
            "input": pick(
                [
                    random_text(),
                    random_text(),
                    random_text(),
                    "\U00020bb7" * 99 + "{{cut:off}}",
                ]
            ),
            "output": random_text(0.5),
            "task_name_in_eng": pick(
                [*[TASK] * 8, None, TASK.upper(), TASK + " ", "other"]
            ),
            "other": pick(SOURCES),
        }

    def random_entities():
        well_formed = [
            {"type": pick(TYPES[:2]), "entity": pick([*NAMES, "", " 甲"])}
            for _ in range(12)
        ]
        return (
            None
            if rng.random() < 0.1
            else rng.choices(MALFORMED_ENTITIES + well_formed, k=pick([0, 1, 3, 6, 25]))
        )

    def random_answer():
        annotations = (
            "{{" + f"{pick(TYPES[:2])}:{pick(NAMES)}" + "}}"
            for _ in range(pick([1, 4, 20]))
        )
        return pick([random_text(), random_text(0.6), "".join(annotations)])

    domains = [None, "", "news", "news", "体育"]
    corpus = [
        {
            **raw_row(row_id),
            "domain": pick(domains),
            "shard_file": pick(SHARDS),
            "split": split,
        }
        for row_id in unique_ids(1500)
        for split in [pick([*["train"] * 17, "validation", "validation", "test"])]
    ]
    train_task_fields = {"task_name_in_eng": TASK, "split": "train"}
    corpus[0] |= {
        **train_task_fields,
        "input": "丁" * 2500,
        "output": "{{time:丁丁}}" * 300,
    }
    corpus[1] |= {
        **train_task_fields,
        "task_name_in_eng": "other",
        "shard_file": "no-task-rows",
    }

    samples = [
        {
            "sample_id": i,
            "text": random_text(),
            "entities": random_entities(),
            "domain": pick(domains),
        }
        for i in unique_ids(60)
    ]
    samples[0]["text"] = "aba甲乙丙丁1" * 200
    sample_ids = [sample["sample_id"] for sample in samples] + [123_456_789]
    vocabulary = [(token, 300 + index, False) for index, token in enumerate(TOKENS)] + [
        ("<tool_call>", 151657, False)
    ]
    vocabulary += [
        (token, token_id, True) for token, token_id in SPECIAL_TOKENS.items()
    ]

    def random_output_ids():
        noise_ids = [
            None,
            -1,
            299,
            2**31 - 1,
            0xE7,
            0x80,
            0xF0,
            0xFF,
            *(token_id for _, token_id, _ in vocabulary),
            151645,
            151645,
        ]
        sequence = list(
            (
                pick(["", "assistant\n", "x\nassistant\n"]) + (random_answer() or "")
            ).encode()
        )
        for _ in range(pick([0, 0, 1, 4])):
            sequence.insert(rng.randint(0, len(sequence)), pick(noise_ids))
        return pick([None, [], *[sequence] * 8])

    run_ids = unique_ids(40)
    steps = [
        -200,
        0,
        20,
        100,
        200,
        300,
        400,
        500,
        600,
        65_400,
        65_600,
        1 << 41,
        200 << 41,
    ]
    log_keys = dict.fromkeys(
        (pick(run_ids[5:]), pick(steps), random_timestamp()) for _ in range(450)
    )
    conv_ids = unique_ids(30)
    turns = [-5, 0, 1, 2, 3, 4, 7, 1023, 1024, 1025, 5000, 1 << 50]
    roles = [
        "system",
        "user",
        "assistant",
        "assistant",
        "tool",
        "tool",
        "tool",
        None,
        "Tool",
    ]
    tool_calls = [
        None,
        {"name": None, "arguments": None},
        {"name": "find", "arguments": '{"q": "甲'},
    ]

    return {
        "corpus_rows": corpus,
        "base_rows": [
            {
                **raw_row(row_id),
                "shard_file": pick([None, None, "old", "no-task-rows", *SHARDS]),
                "extracted_at": random_timestamp(),
            }
            for row_id in unique_ids(80)
        ],
        "shard_files": [
            {
                "shard_file": name,
                "split": pick(["train", "validation"]),
                "size_bytes": pick([None, 5 << 20]),
                "arrived_at": BASE_TIME,
            }
            for name in [*SHARDS[1:], "empty-0", "empty-1", "empty-2"]
        ],
        "vocab_tokens": [
            dict(zip(["token", "code", "special"], entry)) for entry in vocabulary
        ],
        "eval_samples": samples,
        "predictions": with_duplicates(
            [
                {
                    "prediction_id": i,
                    "model": pick(MODELS),
                    "sample_id": pick(sample_ids),
                    "predicted": random_answer(),
                    "predicted_at": random_timestamp(),
                }
                for i in unique_ids(700)
            ]
            + [
                {
                    "prediction_id": 987_654_321,
                    "model": "only-unknown",
                    "sample_id": 123_456_789,
                    "predicted_at": BASE_TIME,
                }
            ]
        ),
        "completions": with_duplicates(
            [
                {
                    "completion_id": i,
                    "model": pick(MODELS[:3]),
                    "sample_id": pick(
                        [None, sample_ids[1], pick(sample_ids), pick(sample_ids)]
                    ),
                    "prompt_tokens": pick([0, 0, 1, 10, 32, 33, -1, 2**31 - 1]),
                    "output_ids": random_output_ids(),
                    "completed_at": random_timestamp(),
                }
                for i in unique_ids(200)
            ]
        ),
        "training_runs": [
            {
                "run_id": run_id,
                "model": pick([None, "unevaluated", *MODELS[1:]]),
                "lora_rank": pick([None, 8]),
                "learning_rate": pick([None, 0.0003]),
                "num_train_epochs": pick([None, 3, 5]),
                "save_steps": pick([None, 0, -100, 100, 500]),
                "started_at": random_timestamp(),
            }
            for run_id in run_ids[:-5]
        ],
        "loss_logs": with_duplicates(
            [
                {
                    "run_id": run_id,
                    "step": step,
                    "epoch": pick(
                        [
                            None,
                            float("nan"),
                            float("inf"),
                            -1.0,
                            0.0,
                            0.5,
                            1.0,
                            1.01,
                            1e6,
                            2e6,
                        ]
                    ),
                    "train_loss": pick(LOSSES) if run_id % 7 else None,
                    "eval_loss": pick(LOSSES) if run_id % 5 else None,
                    "logged_at": logged_at,
                }
                for run_id, step, logged_at in log_keys
            ]
        ),
        "conversations": with_duplicates(
            [
                {
                    "conv_id": pick(conv_ids),
                    "turn": pick([None, *turns]),
                    "role": pick(roles),
                    "text": random_text(),
                }
                for _ in range(200)
            ]
        ),
        "chat_turns": with_duplicates(
            [
                {
                    "conv_id": conv_id,
                    "turn": turn,
                    "role": pick(roles),
                    "content": random_text(),
                    "tool_calls": pick([None, [], rng.choices(tool_calls, k=2)]),
                }
                for conv_id in conv_ids[2:]
                for turn in rng.sample(turns, pick([1, 2, 6, 12]))
            ]
        ),
        "chat_tools": [
            {
                "conv_id": conv_id,
                "tools": pick(
                    [None, [], [None], [""], ['{"name": "find"}', None, "{cut"]]
                ),
            }
            for conv_id in conv_ids[:-5]
        ],
    }
