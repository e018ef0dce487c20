-- Credit profile with analyst and field collector of the representative sales area.
SELECT * FROM credit_profile
