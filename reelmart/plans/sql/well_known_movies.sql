SELECT * FROM {dated_popularity} WHERE num_votes >= 5000
