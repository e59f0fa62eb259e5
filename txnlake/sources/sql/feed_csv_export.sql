SELECT * FROM feed_text
