"""Data format constants: names, markup patterns, prompt templates and training settings.

Fine-tuned models are trained on these exact strings, so changing them requires retraining.
In templates, ``${name}`` is a column placeholder; all other characters are literal.
"""

# Corpus task label, split names and supported entity types.
TASK_COLUMN = "task_name_in_eng"
ENTITY_TASK = "named_entity_recognition"
TRAIN = "train"
VALIDATION = "validation"
SPLITS = (TRAIN, VALIDATION)
ENTITY_TYPES = (
    "time",
    "person_name",
    "company_name",
    "org_name",
    "location",
    "product_name",
)

# Inline markup. An annotation is {{type:entity}}; a type label is the text between {{ and the next colon.
ANNOTATION_PATTERN = r"\{\{([^:{}]+:[^{}]*)\}\}"
TYPE_LABEL_PATTERN = r"\{\{([^:]+):"
SINGLE_BRACE_PATTERN = r"\{[^:{}]+:[^{}]*\}"

# Characters stripped from entities and answers: Unicode whitespace and the four information separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Instruction records: null representation, character limits, placeholder for unannotated outputs, record template.
NULL_TEXT = "None"
LONG_INSTRUCTION_THRESHOLD = 500
MAX_INSTRUCTION_LENGTH = 300
PLACEHOLDER_PREVIEW_LENGTH = 100
PLACEHOLDER_TEMPLATE = "未找到实体标注。原始文本：${preview}..."
RECORD_TEMPLATE = (
    "### 指令：${instruction}\n\n### 输入：${input}\n\n### 输出：${output}"
)

# Plain-text prompt for annotators, and the chat prompt used for both fine-tuning and inference.
ANNOTATION_PROMPT = (
    "请识别并标注以下中文文本中的命名实体（包括人名、地名、时间、组织名、公司名、产品名等）。\n\n"
    "文本：\n${passage}\n\n"
    "请按照以下格式标注：\n{实体类型: 实体文本}\n\n"
    "请直接输出标注结果："
)
CHAT_PROMPT = (
    "<|im_start|>system\n你是一个专业的中文命名实体识别助手。<|im_end|>\n"
    "<|im_start|>user\n请识别以下文本中的实体：\n\n${passage}\n\n格式：{实体类型: 实体}<|im_end|>\n"
    "<|im_start|>assistant\n"
)
CHAT_REPLY = "${reply}<|im_end|>"
ANSWER_MARKER = "assistant"

# ChatML templates for multi-turn conversations with tool use.
DEFAULT_SYSTEM_PROMPT = "You are a helpful assistant."
TURN_TEMPLATE = "<|im_start|>${role}\n${content}<|im_end|>\n"
GENERATION_PROMPT = "<|im_start|>assistant\n"
TOOL_LIST_TEMPLATE = (
    "\n\n# Tools\n\nYou may call one or more functions to assist with the user query.\n\n"
    "You are provided with function signatures within <tools></tools> XML tags:\n<tools>\n${tools}\n</tools>\n\n"
    "For each function call, return a json object with function name and arguments within "
    "<tool_call></tool_call> XML tags:\n"
    '<tool_call>\n{"name": <function-name>, "arguments": <args-json-object>}\n</tool_call>'
)
TOOL_CALL_TURN_TEMPLATE = "<|im_start|>assistant${content}${calls}<|im_end|>\n"
TOOL_CALL_TEMPLATE = (
    '\n<tool_call>\n{"name": "${name}", "arguments": ${arguments}}\n</tool_call>'
)
TOOL_RESPONSES_START = "<|im_start|>user"
TOOL_RESPONSE_TEMPLATE = "\n<tool_response>\n${content}\n</tool_response>"
TOOL_RESPONSES_END = "<|im_end|>\n"

# Token IDs: 0-255 represent single UTF-8 bytes; <|endoftext|> is the padding token and <|im_end|> is the EOS token.
NUM_BYTE_IDS = 256
PAD_ID = 151643
EOS_ID = 151645

# The chat model's special tokens, in ID order. They are stripped from answers.
SPECIAL_TOKENS = (
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
    "<|object_ref_start|>",
    "<|object_ref_end|>",
    "<|box_start|>",
    "<|box_end|>",
    "<|quad_start|>",
    "<|quad_end|>",
    "<|vision_start|>",
    "<|vision_end|>",
    "<|vision_pad|>",
    "<|image_pad|>",
    "<|video_pad|>",
)

# Training and generation settings that affect data preparation.
BLOCK_TOKENS = 2048
BATCH_SIZE = 2
BATCHES_PER_STEP = 8
POOL_SIZE = 800
EPOCHS = 5
SMALL_TRAIN_SPLIT_THRESHOLD = 10_000
MAX_NEW_TOKENS = 100
SAVE_STEPS = 200
