-- Serving rows live at 1795910400 (expiry null or later), member as text.
SELECT key, decode(member) AS member, score, expires_at FROM serving_state
WHERE expires_at IS NULL OR expires_at > 1795910400
