-- uses: feed_frames
SELECT * FROM feed_frames WHERE event = 'message'
