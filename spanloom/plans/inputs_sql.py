"""DuckDB SQL that several jobs' statements start from. It shares no code or constant with the jobs themselves."""

IS_TASK = "task_name_in_eng = 'named_entity_recognition'"
IN_SPLITS = "split IN ('train', 'validation')"
HAS_MARKUP = "coalesce(contains(output, '{{') AND contains(output, '}}'), false)"
SUPPORTED_TYPES = (
    "('time', 'person_name', 'company_name', 'org_name', 'location', 'product_name')"
)
MENTION_PATTERN = r"'\{\{([^:{}]+):([^{}]*)\}\}'"
TYPE_LABEL_PATTERN = r"'\{\{([^:]+):'"
WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

TASK_ROWS = f"(SELECT * FROM corpus_rows WHERE {IS_TASK})"
SHORTENED_INSTRUCTION = "CASE WHEN length(instruction) > 500 THEN split_part(instruction, chr(10), 1) ELSE instruction END"
GUARDED_OUTPUT = f"CASE WHEN {HAS_MARKUP} THEN output ELSE '未找到实体标注。原始文本：' || left(input, 100) || '...' END"


def records_subquery(rows: str, keys: str = "row_id") -> str:
    """A subquery of the instruction records made from ``rows``."""
    return f"""(
        SELECT {keys}, coalesce(left(shortened, 300), '') AS instruction, input, guarded AS output,
               '### 指令：' || coalesce(shortened, 'None') || '\n\n### 输入：' || coalesce(input, 'None')
                   || '\n\n### 输出：' || guarded AS text
        FROM (SELECT *, {SHORTENED_INSTRUCTION} AS shortened, {GUARDED_OUTPUT} AS guarded FROM {rows})
        WHERE guarded IS NOT NULL)"""


def mentions_subquery(rows: str, text: str) -> str:
    """A subquery that repeats ``rows`` for each mark in the column ``text``, with its pos, type and entity."""

    def part(group: int) -> str:
        return f"regexp_replace(unnest(regexp_extract_all({text}, {MENTION_PATTERN}, {group})), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"

    return f"""(
        SELECT * EXCLUDE ({text}), (generate_subscripts(regexp_extract_all({text}, {MENTION_PATTERN}), 1) - 1)::INT AS pos,
               {part(1)} AS type, {part(2)} AS entity
        FROM {rows})"""


def chat_prompt(passage: str) -> str:
    return (
        "'<|im_start|>system\n你是一个专业的中文命名实体识别助手。<|im_end|>\n<|im_start|>user\n请识别以下文本中的实体：\n\n'"
        f" || coalesce({passage}, 'None') || "
        "'\n\n格式：{实体类型: 实体}<|im_end|>\n<|im_start|>assistant\n'"
    )


def annotation_prompt(passage: str) -> str:
    return (
        "'请识别并标注以下中文文本中的命名实体（包括人名、地名、时间、组织名、公司名、产品名等）。\n\n文本：\n'"
        f" || coalesce({passage}, 'None') || "
        "'\n\n请按照以下格式标注：\n{实体类型: 实体文本}\n\n请直接输出标注结果：'"
    )


RECORDS = records_subquery(
    f"corpus_rows WHERE {IS_TASK} AND {IN_SPLITS}", "row_id, split"
)
MENTIONS = mentions_subquery(TASK_ROWS, "output")

LATEST_ANSWERS = """(
    SELECT model, sample_id, prediction_id, predicted, predicted_at FROM predictions
    QUALIFY row_number() OVER (PARTITION BY model, sample_id ORDER BY predicted_at DESC, prediction_id DESC) = 1)"""

LATEST_LOG_LINES = """(
    SELECT run_id, step, epoch, logged_at,
           CASE WHEN isfinite(train_loss) THEN train_loss END AS train_loss,
           CASE WHEN isfinite(eval_loss) THEN eval_loss END AS eval_loss
    FROM loss_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC) = 1)"""

REQUESTS = """(
    SELECT *, coalesce(output_ids[greatest(prompt_tokens::BIGINT, 0) + 1:], []) AS new_ids
    FROM (SELECT DISTINCT * FROM completions))"""
