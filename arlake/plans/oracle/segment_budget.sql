-- Target-month portfolio per segment with rate and expected collection.
SELECT * FROM segments
