-- uses: join_listing
SELECT name, cid, date, volume FROM join_listing
WHERE name IN ('VALEXIA', 'NORDANE GROUPE', 'BRUGEVA') AND alias IN ('paris', 'bruxelle')
  AND date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
