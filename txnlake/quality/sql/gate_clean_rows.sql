SELECT feed_text.* FROM feed_text JOIN feed USING (arrival_seq) WHERE reject_reason = ''
