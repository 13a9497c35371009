SELECT msno,
       CASE WHEN h % 100 < 80 THEN 'train' ELSE 'test' END AS side,
       CASE WHEN side = 'train' THEN (h % 4)::INT END AS fold_of_4,
       CASE WHEN side = 'train' THEN (h % 3)::INT END AS fold_of_3
FROM (SELECT DISTINCT msno, ('0x' || md5(msno)[:8])::BIGINT AS h FROM train_labels)
