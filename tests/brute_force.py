"""Naive Python reference implementations for results that SQL can't express. They share no code with the library."""

import math
import re
from collections import Counter, defaultdict
from functools import cached_property
from itertools import pairwise

import numpy as np

from tests.helpers import TASK, read_rows

SPLITS = ("train", "validation")
TYPES = ("time", "person_name", "company_name", "org_name", "location", "product_name")
PAD, END = 151643, 151645


def mentions(text):
    return [
        (entity_type.strip(), entity.strip())
        for entity_type, entity in re.findall(r"\{\{([^:{}]+):([^{}]*)\}\}", text or "")
    ]


def gold_entities(sample):
    pairs = [
        (entity["type"], entity["entity"])
        for entity in sample["entities"] or []
        if entity
    ]
    return [pair for pair in pairs if None not in pair]


def pair_up(gold, pred):
    """Return the exact matches and the partial matches, each as a list of ``(gold index, predicted index)``."""
    unmatched_gold = list(range(len(gold)))
    unmatched_pred = list(range(len(pred)))

    def match_greedily(is_match):
        for p in list(unmatched_pred):
            for g in unmatched_gold:
                if gold[g][0] == pred[p][0] and is_match(gold[g][1], pred[p][1]):
                    unmatched_gold.remove(g)
                    unmatched_pred.remove(p)
                    yield g, p
                    break

    return list(match_greedily(lambda a, b: a == b)), list(
        match_greedily(lambda a, b: a and b and (a in b or b in a))
    )


def match_counts(gold, pred):
    exact, partial = map(len, pair_up(gold, pred))
    return {
        "true_entities": len(gold),
        "pred_entities": len(pred),
        "exact_matches": exact,
        "partial_matches": partial,
    }


def longest_match_tokenize(text, vocabulary):
    """Yield ``(start, token)`` left to right, taking the longest vocabulary match or else a single character."""
    lengths, start = sorted({len(word) for word in vocabulary if word}, reverse=True), 0
    while start < len(text):
        token = next(
            (
                text[start : start + n]
                for n in lengths
                if text[start : start + n] in vocabulary
            ),
            text[start],
        )
        yield start, token
        start += len(token)


def prompt(passage):
    return (
        "<|im_start|>system\n你是一个专业的中文命名实体识别助手。<|im_end|>\n<|im_start|>user\n请识别以下文本中的实体：\n\n"
        + str(passage)
        + "\n\n格式：{实体类型: 实体}<|im_end|>\n<|im_start|>assistant\n"
    )


def build_records(rows):
    for row in rows:
        is_annotated = all(braces in (row["output"] or "") for braces in ("{{", "}}"))
        if is_annotated or row["input"] is not None:
            label = (
                row["output"]
                if is_annotated
                else "未找到实体标注。原始文本：" + row["input"][:100] + "..."
            )
            instruction = str(row["instruction"])
            sections = (
                (
                    instruction.partition("\n")[0]
                    if len(instruction) > 500
                    else instruction
                ),
                row["input"],
                label,
            )
            text = "### 指令：%s\n\n### 输入：%s\n\n### 输出：%s" % sections
            yield {
                **row,
                "placeholder": not is_annotated,
                "text": text,
                "chat": prompt(row["input"]) + label + "<|im_end|>",
            }


def cut(items, size):
    return [items[start : start + size] for start in range(0, len(items), size)]


class Expected:
    """Expected results for one data folder. Each public method is named after the job that it checks."""

    def __init__(self, folder):
        self.folder = folder
        vocabulary = read_rows(folder, "vocab_tokens")
        self.codes = {entry["token"]: entry["code"] for entry in vocabulary}
        self.special = {entry["code"] for entry in vocabulary if entry["special"]}
        self.bytes = {
            token_id: token.encode() for token, token_id in self.codes.items()
        } | {i: bytes([i]) for i in range(256)}
        self.samples = read_rows(folder, "eval_samples")
        self.completions = {
            row["completion_id"]: row for row in read_rows(folder, "completions")
        }.values()
        corpus = sorted(read_rows(folder, "corpus_rows"), key=lambda row: row["row_id"])
        self.task_rows = [row for row in corpus if row["task_name_in_eng"] == TASK]
        self.rows = {
            split: [row for row in self.task_rows if row["split"] == split]
            for split in SPLITS
        }

    @cached_property
    def _tokens_by_initial(self):
        by_first_char = defaultdict(list)
        for token in sorted(filter(None, self.codes), key=len, reverse=True):
            by_first_char[token[0]].append(token)
        return by_first_char

    def _encode(self, text):
        ids, pos = [], 0
        while pos < len(text):
            token = next(
                (
                    token
                    for token in self._tokens_by_initial[text[pos]]
                    if text.startswith(token, pos)
                ),
                None,
            )
            ids += [self.codes[token]] if token else text[pos].encode()
            pos += len(token or " ")
        return ids

    def _decode(self, ids, skip_ids=()):
        return b"".join(
            self.bytes.get(i, b"") for i in ids if i not in skip_ids
        ).decode("utf-8", "replace")

    @cached_property
    def _records(self):
        return {
            split: [
                {**record, "ids": self._encode(record["chat"])}
                for record in build_records(rows)
            ]
            for split, rows in self.rows.items()
        }

    def tokenize_records(self):
        for record in sum(self._records.values(), []):
            ids = self._encode(record["text"])
            yield {
                "row_id": record["row_id"],
                "split": record["split"],
                "input_ids": ids,
                "n_tokens": len(ids),
            }

    def tokenize(self):
        for sample in self.samples:
            ids = self._encode(prompt(sample["text"]))
            yield {
                "sample_id": sample["sample_id"],
                "input_ids": ids,
                "n_tokens": len(ids),
            }

    def prepare_training_blocks(self):
        for split, records in self._records.items():
            for block_id, block in enumerate(
                cut([i for record in records for i in [*record["ids"], END]], 2048)
            ):
                if len(block) == 2048:
                    yield {"split": split, "block_id": block_id, "input_ids": block}

    def pack_sequences(self):
        for split, records in self._records.items():
            token_stream = [
                i for record in records for i in [*self._encode(record["text"]), END]
            ]
            for block_id, block in enumerate(cut(token_stream, 512)):
                yield {"split": split, "block_id": block_id, "input_ids": block}

    def block_manifest(self):
        for split, records in self._records.items():
            token_origins = [
                (record["row_id"], offset)
                for record in records
                for offset in range(len(record["ids"]) + 1)
            ]
            for block_id, block in enumerate(
                cut(token_origins[: len(token_origins) // 2048 * 2048], 2048)
            ):
                segments = {}
                for block_offset, (row_id, offset) in enumerate(block):
                    new_segment = {
                        "row_id": row_id,
                        "block_offset": block_offset,
                        "record_offset": offset,
                        "n_tokens": 0,
                    }
                    segments.setdefault(row_id, new_segment)["n_tokens"] += 1
                yield from (
                    {"split": split, "block_id": block_id, **segment}
                    for segment in segments.values()
                )

    def length_grouped_batches(self):
        for split, records in self._records.items():
            truncated = [(record["row_id"], record["ids"][:2048]) for record in records]
            batches = [
                batch
                for pool in cut(truncated, 800)
                for batch in cut(sorted(pool, key=lambda r: -len(r[1])), 2)
            ]
            for batch_id, batch in enumerate(batches):
                for slot, (row_id, ids) in enumerate(batch):
                    n_pad = len(batch[0][1]) - len(ids)
                    assignment = {
                        "row_id": row_id,
                        "split": split,
                        "batch_id": batch_id,
                        "slot": slot,
                    }
                    yield {
                        **assignment,
                        "input_ids": ids + [PAD] * n_pad,
                        "n_pad": n_pad,
                    }

    def batching_cost_comparison(self):
        lengths = [len(record["ids"]) for record in self._records["train"]]
        truncated_lengths = [min(length, 2048) for length in lengths]
        in_order_padding = sum(
            max(batch) * len(batch) - sum(batch) for batch in cut(truncated_lengths, 2)
        )
        grouped_padding = sum(
            row["n_pad"]
            for row in self.length_grouped_batches()
            if row["split"] == "train"
        )
        n_blocks, remainder = divmod(sum(lengths) + len(lengths), 2048)
        for method, *values in [
            (
                "in_order",
                len(truncated_lengths),
                sum(truncated_lengths),
                in_order_padding,
                sum(lengths) - sum(truncated_lengths),
            ),
            (
                "length_grouped",
                len(truncated_lengths),
                sum(truncated_lengths),
                grouped_padding,
                sum(lengths) - sum(truncated_lengths),
            ),
            ("packed", n_blocks, n_blocks * 2048, 0, remainder),
        ]:
            metrics = dict(zip(["n_sequences", "n_tokens", "n_pad", "n_lost"], values))
            yield {
                "method": method,
                **metrics,
                "n_steps": 5 * math.ceil(values[0] / 16),
            }

    def token_length_profile(self):
        groups = defaultdict(list)
        for record in sum(self._records.values(), []):
            groups[record["split"], record["domain"]].append(len(record["ids"]))
        for (split, domain), lengths in groups.items():
            yield {
                **{
                    "split": split,
                    "domain": domain,
                    "n_records": len(lengths),
                    "n_tokens": sum(lengths),
                },
                **{
                    f"p{p}": sorted(lengths)[(p * len(lengths) + 99) // 100 - 1]
                    for p in (50, 90, 99)
                },
                **{
                    f"n_over_{limit}": sum(length > limit for length in lengths)
                    for limit in (512, 2048)
                },
                "max_tokens": max(lengths),
            }

    def refreshed_streams(self):
        """Yield each split of the merged table with its rows, records and concatenated token IDs."""
        base = sorted(
            read_rows(self.folder, "base_rows"), key=lambda row: row["row_id"]
        )
        for split, rows in {**self.rows, "train": base + self.rows["train"]}.items():
            records = list(build_records(rows))
            yield split, rows, records, [
                i for record in records for i in [*self._encode(record["chat"]), END]
            ]

    def refresh_training_data(self):
        for split, rows, records, ids in self.refreshed_streams():
            counts = {
                "n_rows": len(rows),
                "n_rejected": len(rows) - len(records),
                "n_records": len(records),
            }
            yield {
                "split": split,
                **counts,
                "n_tokens": len(ids),
                "n_blocks": len(ids) // 2048,
            }

    def token_model_loss(self):
        bigram_counts = Counter(
            bigram
            for record in self._records["train"]
            for bigram in pairwise([*record["ids"], END])
        )
        context_counts = Counter(first for first, _ in bigram_counts.elements())
        groups = defaultdict(list)
        for record in sum(self._records.values(), []):
            groups[record["split"], record["placeholder"]].append(record)
        for (split, placeholder), records in groups.items():
            bigrams = [
                bigram
                for record in records
                for bigram in pairwise([*record["ids"], END])
            ]
            probabilities = [
                (bigram_counts[bigram] + 1)
                / (context_counts[bigram[0]] + 256 + len(self.codes))
                for bigram in bigrams
            ]
            loss = -math.fsum(map(math.log, probabilities)) / len(bigrams)
            counts = {"n_records": len(records), "n_pairs": len(bigrams)}
            yield {
                "split": split,
                "placeholder": placeholder,
                **counts,
                "loss": loss,
                "perplexity": math.exp(loss),
            }

    def generate_batch(self, max_new_tokens=None):
        for sample in self.samples:
            generated_ids = self._encode(
                re.sub("([0-9]+)", r"{{time:\1}}", str(sample["text"]))
            )[:max_new_tokens]
            response = self._decode(
                self._encode(prompt(sample["text"])) + generated_ids, self.special
            )
            yield {
                "sample_id": sample["sample_id"],
                "n_new": len(generated_ids),
                "cut": False,
                "response": response,
            }

    def stream_inference(self, max_new_tokens=None):
        for row in self.generate_batch(max_new_tokens):
            answer = row.pop("response").rpartition("assistant")[2].strip()
            yield {**row, "answer": answer}

    def batch_inference(self):
        for row in self.stream_inference(100):
            yield {name: value for name, value in row.items() if name != "cut"}

    def evaluate_model(self):
        answers = {row["sample_id"]: row["answer"] for row in self.stream_inference()}
        sample_counts = [
            match_counts(gold_entities(sample), mentions(answers[sample["sample_id"]]))
            for sample in self.samples
        ]
        totals = {
            name: sum(counts[name] for counts in sample_counts)
            for name in match_counts([], [])
        }
        n_matched = totals["exact_matches"] + totals["partial_matches"]

        def compute_scores(counts):
            n_gold, n_pred, exact, _ = counts.values()
            scores = (
                exact / max(n_pred, 1),
                exact / max(n_gold, 1),
                2 * exact / max(n_gold + n_pred, 1),
            )
            return dict(zip(["precision", "recall", "f1"], scores))

        yield {
            **{"n_samples": len(sample_counts), "n_cut": 0, **totals},
            **{
                "false_positives": totals["pred_entities"] - n_matched,
                "false_negatives": totals["true_entities"] - n_matched,
            },
            **{
                f"micro_{name}": value for name, value in compute_scores(totals).items()
            },
            **{
                f"macro_{name}": sum(compute_scores(c)[name] for c in sample_counts)
                / max(len(sample_counts), 1)
                for name in compute_scores(totals)
            },
        }

    def detokenize_completions(self):
        for row in self.completions:
            ids, prompt_length = row["output_ids"], max(row["prompt_tokens"], 0)
            values = [None] * 3
            if ids is not None:
                values = (
                    self._decode(ids[:prompt_length]),
                    self._decode(ids[prompt_length:]),
                    sum(i not in self.bytes for i in ids),
                )
            yield {
                "completion_id": row["completion_id"],
                **dict(zip(["prompt", "reply", "n_unknown"], values)),
            }

    def _answer(self, completion, marker="assistant"):
        ids = completion["output_ids"]
        return (
            None
            if ids is None
            else self._decode(ids, self.special).rpartition(marker)[2].strip()
        )

    def extract_answers(self):
        for row in self.completions:
            yield {
                **{key: row[key] for key in ("completion_id", "model", "sample_id")},
                "answer": self._answer(row),
            }

    def extract_answer(self):
        for row in self.completions:
            answer = self._answer(row, "\nassistant\n")
            differs = None if answer is None else answer != self._answer(row)
            yield {
                "completion_id": row["completion_id"],
                "answer": answer,
                "bare_marker_differs": differs,
            }

    def evaluate_completions(self):
        gold = {sample["sample_id"]: gold_entities(sample) for sample in self.samples}
        totals_by_model = defaultdict(Counter)
        for row in self.completions:
            if row["sample_id"] in gold:
                counts = match_counts(
                    gold[row["sample_id"]], mentions(self._answer(row))
                )
                totals_by_model[row["model"]].update(counts, n_completions=1)
        for model, totals in totals_by_model.items():
            micro_f1 = (
                2
                * totals["exact_matches"]
                / max(totals["true_entities"] + totals["pred_entities"], 1)
            )
            yield {"model": model, **totals, "micro_f1": micro_f1}

    @cached_property
    def _lexicon(self):
        counts = Counter(
            mention for row in self.rows["train"] for mention in mentions(row["output"])
        )
        lexicon = {}
        for entity_type, entity in sorted(
            counts, key=lambda mention: (-counts[mention], mention)
        ):
            if len(entity) >= 2:
                lexicon.setdefault(entity, entity_type)
        return lexicon

    def _looked_up(self, sample):
        tokens = longest_match_tokenize(sample["text"] or "", self._lexicon)
        return [
            (start, self._lexicon[token], token)
            for start, token in tokens
            if token in self._lexicon
        ]

    def lexicon_baseline(self):
        for sample in self.samples:
            for start, entity_type, entity in self._looked_up(sample):
                yield {
                    "sample_id": sample["sample_id"],
                    "start": start,
                    "type": entity_type,
                    "entity": entity,
                }

    def score_samples(self):
        for sample in self.samples:
            counts = match_counts(
                gold_entities(sample), [hit[1:] for hit in self._looked_up(sample)]
            )
            n_gold, n_pred, exact, partial = counts.values()
            yield {
                **{"sample_id": sample["sample_id"], **counts},
                "text_length": None if sample["text"] is None else len(sample["text"]),
                "false_positives": n_pred - exact - partial,
                "false_negatives": n_gold - exact - partial,
                "precision_strict": exact / max(n_pred, 1),
                "recall_strict": exact / max(n_gold, 1),
            }

    def type_classifier_epochs(self):
        examples = {
            split: [
                (set(e), TYPES.index(t))
                for row in rows
                for t, e in mentions(row["output"])
                if e and t in TYPES
            ]
            for split, rows in self.rows.items()
        }
        weights = defaultdict(lambda: np.zeros(6))

        def predict_proba(characters):
            exp_logits = np.exp(sum(weights[character] for character in characters))
            return exp_logits / exp_logits.sum()

        def mean_loss(split):
            losses = [
                -math.log(predict_proba(characters)[label])
                for characters, label in examples[split]
            ]
            return math.fsum(losses) / len(losses) if losses else None

        for epoch in range(6):
            yield {
                "epoch": epoch,
                "train_loss": mean_loss("train"),
                "eval_loss": mean_loss("validation"),
            }
            errors = [
                predict_proba(characters) - np.eye(6)[label]
                for characters, label in examples["train"]
            ]
            for (characters, _), error in zip(examples["train"], errors):
                for character in characters:
                    weights[character] -= error / len(errors)
