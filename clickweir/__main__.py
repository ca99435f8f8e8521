from clickweir.cli import main

main()
