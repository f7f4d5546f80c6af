SELECT hh_id,
       list_transform([*COLUMNS('^f(14815|163\d\d)$')], lambda score: if(score = 0, 50, score)) AS lifestyle_scores,
       list_transform([*COLUMNS('^f151\d\d$')], lambda score: if(score = 0, 5, score)) AS media_scores
FROM households
