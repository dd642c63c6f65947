-- uses: bursts
SELECT * FROM bursts
