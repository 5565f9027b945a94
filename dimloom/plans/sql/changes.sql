-- uses: envelopes
SELECT * FROM envelopes WHERE is_valid
