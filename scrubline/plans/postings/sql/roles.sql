-- The roles in order, with their keywords.
SELECT * FROM (VALUES
    (1, 'ML / AI Engineer or Scientist / Director', 'machine learning|ml|ai|deep learning|nlp|computer vision'),
    (2, 'Data Scientist / Applied Scientist', 'applied scientist|data scientist|data scienc|predictive|analytics practitioner|decision scientist'),
    (3, 'Data Engineer', 'data architect|data integration|data model|data pipeline|etl|database|engineer'),
    (4, 'Data Analyst', 'data analyst|analytics| bi|business intelligence|reporting|insights'),
    (5, 'Research / Scientific', 'research|scientist|r&d|investigator|biomedical|clinical|molecular|statistical'),
    (6, 'Software / Engineering', 'software|developer'),
    (7, 'Executive / Management', 'manager|director|vp|chief|head|officer|executive')
) AS roles(position, label, keywords)
