-- uses: stories
SELECT * FROM stories
