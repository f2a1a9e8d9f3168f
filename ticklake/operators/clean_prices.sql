-- uses: priced_quotes
SELECT path, symbol, last, price FROM priced_quotes
