SELECT posting_id,
    regexp_replace(lower(job_title), '[-,./()–]', ' ', 'g')
        .replace('senior', 'sr').replace(' iii', ' sr').replace(' ii', ' mid').replace(' i ', ' jr ').replace(' 1 ', ' jr ')
        .regexp_replace(' {1,4}', ' ', 'g').trim(' ') AS job_title_cleaned
FROM job_postings
