SELECT passenger_id, surname,
    min(if(witness AND sex = 'female' AND survived = 0, 0, 1)) OVER (PARTITION BY surname) AS no_lost_woman,
    min(if(witness AND sex = 'male' AND survived = 1, 0, 1)) OVER (PARTITION BY surname) AS no_saved_man
FROM (SELECT *, split_part(name, ',', 1) AS surname, age >= 12 AND (sibsp > 0 OR parch > 0) AS witness FROM passengers)
