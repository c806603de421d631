-- uses: postings_clean
SELECT * FROM postings_clean
