-- uses: ruled_messages
SELECT * EXCLUDE (value) FROM ruled_messages WHERE outcome = 'applied'
