-- Script ids and titles.
SELECT script_id, title FROM scripts
