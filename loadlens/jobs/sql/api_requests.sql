-- Requests whose path starts with /app/api, ASCII case ignored.
SELECT * FROM requests
WHERE starts_with(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '/app/api')
