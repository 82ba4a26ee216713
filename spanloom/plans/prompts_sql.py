"""DuckDB SQL equivalents of the prompt rendering jobs."""

from spanloom.plans.inputs_sql import RECORDS, TASK_ROWS, annotation_prompt, chat_prompt

ANNOTATION_PROMPTS = (
    f"SELECT row_id, {annotation_prompt('input')} AS prompt FROM {TASK_ROWS}"
)

TRAINING_CHATS = f"SELECT row_id, split, {chat_prompt('input')} || output || '<|im_end|>' AS chat FROM {RECORDS}"

INFERENCE_PROMPTS = (
    f"SELECT sample_id, {chat_prompt('text')} AS prompt FROM eval_samples"
)

RENDER_CONVERSATIONS = """
WITH ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS nth
    FROM conversations)
SELECT conv_id,
       string_agg(
           CASE WHEN nth = 1 AND role IS DISTINCT FROM 'system'
                THEN '<|im_start|>system\nYou are a helpful assistant.<|im_end|>\n' ELSE '' END
           || CASE WHEN role IN ('system', 'user', 'assistant')
                   THEN '<|im_start|>' || role || '\n' || coalesce(text, '') || '<|im_end|>\n' ELSE '' END,
           '' ORDER BY nth) || '<|im_start|>assistant\n' AS chat
FROM ordered GROUP BY conv_id
"""

TOOL_SYSTEM_HEADERS = """
WITH openings AS (SELECT * FROM chat_turns QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY turn) = 1),
offers AS (
    SELECT conv_id, string_agg('\n' || tool, '' ORDER BY nth) AS signatures
    FROM (SELECT conv_id, unnest(tools) AS tool, generate_subscripts(tools, 1) AS nth FROM chat_tools)
    GROUP BY conv_id)
SELECT conv_id,
       '<|im_start|>system\n'
       || CASE WHEN role = 'system' THEN coalesce(content, '') ELSE 'You are a helpful assistant.' END
       || coalesce(
           '\n\n# Tools\n\nYou may call one or more functions to assist with the user query.\n\n'
           || 'You are provided with function signatures within <tools></tools> XML tags:\n<tools>' || signatures
           || '\n</tools>\n\nFor each function call, return a json object with function name and arguments within '
           || '<tool_call></tool_call> XML tags:\n'
           || '<tool_call>\n{"name": <function-name>, "arguments": <args-json-object>}\n</tool_call>', '')
       || '<|im_end|>\n' AS header
FROM openings LEFT JOIN offers USING (conv_id)
"""

_TOOL_TURN = """
CASE WHEN role = 'system' AND row_number() OVER talk = 1 THEN ''
     WHEN role = 'assistant' AND len(tool_calls) > 0 THEN
         '<|im_start|>assistant' || coalesce('\n' || nullif(content, ''), '')
         || array_to_string(['\n<tool_call>\n{"name": "' || coalesce(c.name, '') || '", "arguments": '
                             || coalesce(c.arguments, '') || '}\n</tool_call>' FOR c IN tool_calls], '')
         || '<|im_end|>\n'
     WHEN role IN ('system', 'user', 'assistant') THEN
         '<|im_start|>' || role || '\n' || coalesce(content, '') || '<|im_end|>\n'
     WHEN role = 'tool' THEN
         CASE WHEN lag(role) OVER talk = 'tool' THEN '' ELSE '<|im_start|>user' END
         || '\n<tool_response>\n' || coalesce(content, '') || '\n</tool_response>'
         || CASE WHEN lead(role) OVER talk = 'tool' THEN '' ELSE '<|im_end|>\n' END
     ELSE '' END"""

RENDER_TOOL_CONVERSATIONS = f"""
WITH printed AS (
    SELECT conv_id, turn, {_TOOL_TURN} AS piece
    FROM (SELECT DISTINCT * FROM chat_turns) WINDOW talk AS (PARTITION BY conv_id ORDER BY turn))
SELECT conv_id, header || string_agg(piece, '' ORDER BY turn) AS chat
FROM printed JOIN ({TOOL_SYSTEM_HEADERS}) USING (conv_id) GROUP BY conv_id, header
"""
