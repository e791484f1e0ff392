SELECT dataset, column_names, len(column_names) AS width
FROM (VALUES
    ('title_basics', ['tconst', 'title_type', 'primary_title', 'original_title', 'is_adult',
                      'start_year', 'end_year', 'runtime_minutes', 'genres']),
    ('title_ratings', ['tconst', 'average_rating', 'num_votes']),
    ('title_principals', ['tconst', 'ordering', 'nconst', 'category', 'job', 'characters']),
    ('name_basics', ['nconst', 'primary_name', 'birth_year', 'death_year', 'primary_profession',
                     'known_for_titles'])
) AS layouts (dataset, column_names)
