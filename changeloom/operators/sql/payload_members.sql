-- uses: all_payloads
-- The last value of each top-level key of each readable payload. A payload that is not strict JSON
-- gets double quotes for single ones and is cut after the first brace that completes it.
WITH requoted AS (
    SELECT route, holder, position, record_time,
           CASE WHEN json_valid(payload) THEN payload
                ELSE array_to_string(list_transform(
                    regexp_extract_all(payload, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$),
                    lambda token: CASE WHEN token LIKE $$'%'$$
                        THEN '"' || regexp_replace(replace(token[2:-2], $$\'$$, $$'$$), $$\\?"$$, $$\\"$$, 'g') || '"'
                        ELSE token END), '')
           END AS text
    FROM all_payloads
    WHERE regexp_matches(payload, '^[ \t\r\n]*\{')
),
documents AS (
    SELECT * EXCLUDE (text),
           CASE WHEN json_valid(text) THEN text
                ELSE list_filter(
                    list_transform(string_split(text, '}'),
                        lambda part, n: array_to_string(string_split(text, '}')[:n], '}') || '}')[:-2],
                    lambda head: json_valid(head))[1]
           END AS document
    FROM requoted
)
SELECT route, holder, position, record_time, member.key,
       arg_max(member.type, member.id) AS kind,
       arg_max_null(member.value, member.id) AS value
FROM documents, json_each(document) AS member
GROUP BY ALL
