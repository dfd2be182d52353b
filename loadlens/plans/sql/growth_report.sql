SELECT * FROM rank_growth
