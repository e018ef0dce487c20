-- One sales area per customer: best status, then lowest channel.
SELECT * FROM representative
